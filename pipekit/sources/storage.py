"""File and folder utilities for any file system accessible to Spark.

These functions handle only paths and small metadata files on the driver; data files are always read
and written by Spark tasks.
"""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pipekit.session import is_single_machine

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MIN_ROWS_PER_TASK = 20_000


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder or a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden entries that Spark's readers skip."""
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a folder, in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def repartition_single_file(
    rows: DataFrame, path: str, min_rows_per_task: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    """Repartition ``rows`` read from a single Parquet file to parallelize expensive per-row processing.

    Spark cannot split a row group, so the number of row groups limits parallelism. Folders,
    small files and files with enough row groups are not shuffled.
    """
    spark = rows.sparkSession
    if not is_file(spark, path):
        return rows
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_class.open(
        spark._jsc.hadoopConfiguration(), _get_fs_and_path(spark, path)[1]
    )
    try:
        n_rows = reader.getRecordCount()
        n_row_groups = reader.getRowGroups().size()
    finally:
        reader.close()
    n_tasks = min(n_rows // min_rows_per_task, spark.sparkContext.defaultParallelism)
    return rows.repartition(n_tasks) if n_tasks > 2 * n_row_groups else rows


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising FileExistsError if the target exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a schema, into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    temp_path = posixpath.join(
        posixpath.dirname(path), f"_{generate_unique_name('note')}"
    )
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move(spark, temp_path, path)


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name suitable for folders and SQL identifiers."""
    return f"{prefix}_{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, accessible to all executors.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_single_machine(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="pipekit-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_work_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared folder."""
    return qualify_path(
        spark, posixpath.join(get_shared_folder(spark), generate_unique_name(prefix))
    )


class TempFolder:
    """A uniquely named temporary folder under ``parent``, hidden from Spark's readers.

    The library only deletes folders created this way, so it never deletes a user's existing path.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._path = posixpath.join(parent, f"_{generate_unique_name('draft')}")

    @property
    def path(self) -> str:
        """The folder's current path, which may not exist until the first write."""
        return self._path

    def publish_as(self, target: str) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        move(self._spark, self._path, target)
        self._path = target

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary folder under ``parent`` and delete it on exit."""
    folder = TempFolder(spark, parent)
    make_folder(spark, folder.path)
    try:
        yield folder.path
    finally:
        folder.remove()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(
        qualify_path(spark, folder)
    ):
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet. Like ``truncate_lineage``, but more compact, and later scans can be pruned."""
    spark = rows.sparkSession
    folder = folder or new_work_folder_path(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block.

    Use this for results that must not be recomputed, such as responses from an external service.
    Cached data would be recomputed after executor loss.
    """
    with scratch_folder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ) as folder:
        yield materialize(rows, f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. The DataFrame must be safe to recompute."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
