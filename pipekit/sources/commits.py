"""Idempotent writes for jobs and micro-batches that may be retried.

Like Spark's streaming checkpoints, these require a file system with atomic renames.
"""

import posixpath
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pipekit.sources.storage import TempFolder, exists, move, list_visible_names

Writer = Callable[[str], None]

_PARALLEL_MOVES = 32


def write_once(spark: SparkSession, folder: str, write: Writer) -> TempFolder | None:
    """Call ``write`` on a staging folder, then rename it to ``folder``. Return None if ``folder`` already exists."""
    if exists(spark, folder):
        return None
    staging_folder = TempFolder(spark, posixpath.dirname(folder))
    try:
        write(staging_folder.path)
        staging_folder.publish_as(folder)
    except Exception:
        staging_folder.remove()
        raise
    return staging_folder


class VersionedFolder:
    """Numbered versions of a folder, e.g. for state carried between micro-batches.

    The last two versions are retained because a retried batch needs the preceding version. Older ones
    are deleted only if this instance wrote them; versions from previous runs are never touched.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark, self._parent = spark, parent
        self._written: deque[TempFolder] = deque()

    def folder(self, version: int) -> str:
        """Return the folder path for ``version``."""
        return f"{self._parent}/{version:010d}"

    def latest(self) -> int | None:
        """Return the latest version number, or None if there are no versions."""
        return max(
            map(int, list_visible_names(self._spark, self._parent)), default=None
        )

    def write(self, version: int, write: Writer) -> None:
        """Write ``version`` if it does not already exist."""
        if version_folder := write_once(self._spark, self.folder(version), write):
            self._written.append(version_folder)
        if len(self._written) > 2:
            self._written.popleft().remove()


def append_files_once(
    spark: SparkSession, folder: str, change_id: str, write: Writer
) -> TempFolder | None:
    """Append the files produced by ``write`` to ``folder``, at most once per ``change_id``.

    The files are committed atomically under ``_changes/<change_id>`` and then moved into place.
    That folder serves as a commit marker: a retry that finds it only moves the remaining files.
    Unlike Spark's file sink, this keeps existing rows visible and lets multiple jobs append to
    the same folder.

    Returns the commit marker, or None if it already existed. Remove it once the change can no longer be retried.
    """
    commit_marker = write_once(spark, _commit_marker_folder(folder, change_id), write)
    move_all(
        spark, _pending_moves(spark, _commit_marker_folder(folder, change_id), folder)
    )
    return commit_marker


def append_once(
    rows: DataFrame, folder: str, change_id: str, partition_by: Iterable[str] = ()
) -> TempFolder | None:
    """Append ``rows`` to a Parquet folder, at most once per ``change_id``. Return the commit marker if it is new."""
    return append_files_once(
        rows.sparkSession,
        folder,
        change_id,
        rows.write.partitionBy(list(partition_by)).parquet,
    )


def changed_partitions(
    spark: SparkSession, folder: str, change_id: str, depth: int
) -> list[list[str]]:
    """Return the partitions a change wrote to, each as a list of ``column=value`` path segments."""
    partitions = [[]]
    for _ in range(depth):
        child_names = (
            list_visible_names(
                spark, "/".join([_commit_marker_folder(folder, change_id), *path])
            )
            for path in partitions
        )
        partitions = [
            [*path, name]
            for path, names in zip(partitions, child_names)
            for name in names
        ]
    return partitions


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Rename files concurrently, since renames are I/O-bound."""
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(lambda paths: move(spark, *paths), moves))


def _commit_marker_folder(folder: str, change_id: str) -> str:
    return f"{folder}/_changes/{change_id}"


def _pending_moves(
    spark: SparkSession, source: str, target: str
) -> Iterator[tuple[str, str]]:
    for name in list_visible_names(spark, source):
        paths = f"{source}/{name}", f"{target}/{name}"
        is_partition = "=" in name
        yield from _pending_moves(spark, *paths) if is_partition else [paths]
