"""Write text output as numbered shards, each starting with a header."""

import bz2
import hashlib
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pipekit.functions.columns import named
from pipekit.sources.commits import move_all, write_once
from pipekit.sources.storage import (
    list_names,
    exists,
    make_folder,
    qualify_path,
    read_text_file,
    generate_unique_name,
    list_visible_names,
    write_text_atomic,
)

# Runs of S are replaced by the shard index and runs of N by the shard count, both zero-padded.
DEFAULT_TEMPLATE = "-SSSSS-of-NNNNN"
# First line of each shard when the caller does not specify a header.
DEFAULT_HEADER = "no header was set!"

_ROW_NUMBER_BITS = 33
_SHARD_NAMES_FILE = "names.json"
_CODEC_BY_EXTENSION = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}
_COMPRESSORS = {
    "none": None,
    "gzip": partial(zlib.compressobj, wbits=16 + zlib.MAX_WBITS),
    "bzip2": bz2.BZ2Compressor,
    "deflate": zlib.compressobj,
}


def write_shards(
    lines_df: DataFrame,
    prefix: str,
    suffix: str = "",
    n_shards: int = 0,
    header: str = DEFAULT_HEADER,
    template: str = DEFAULT_TEMPLATE,
    newlines: bool = True,
    compression: str = "auto",
) -> list[str]:
    """Write a DataFrame with a single string column as UTF-8 shards and return their paths.

    Every shard, even an empty one, starts with the header line and a blank line. Shards are staged
    in a hidden folder and renamed only when all are complete; existing files are never overwritten.
    If a run is interrupted while renaming, the next run with the same output pattern resumes the
    commit instead of rewriting the data. Nulls are written as empty lines.

    :param n_shards: number of shards; 0 writes one per non-empty partition, which avoids a shuffle.
    :param template: shard name template placed between prefix and suffix; if empty, a single file is written.
    :param newlines: if false, omit the separator after each data line and the blank line after the header.
    :param compression: ``none``, ``gzip``, ``bzip2``, ``deflate``, or ``auto`` to infer it from the file extension.
    """
    if len(lines_df.columns) != 1 or n_shards < 0:
        raise ValueError(
            "Shards need exactly one text column and a count that is not negative"
        )
    if compression == "auto":
        compression = _CODEC_BY_EXTENSION.get(
            posixpath.splitext(prefix + template + suffix)[1], "none"
        )
    if compression not in _COMPRESSORS:
        raise ValueError(
            f"Unknown compression {compression!r}; use auto, {', '.join(_COMPRESSORS)}"
        )

    spark = lines_df.sparkSession
    write = _write_lines if newlines else _write_without_separator
    pattern = qualify_path(spark, prefix + template + suffix)
    parent = posixpath.dirname(pattern)
    staging_prefix = f"_shards_{hashlib.sha256(pattern.encode()).hexdigest()[:16]}"
    for name in list_names(spark, parent):
        if name.startswith(staging_prefix) and (
            paths := _commit_staged_shards(spark, f"{parent}/{name}")
        ):
            return paths

    def stage_shards(scratch: str) -> None:
        make_folder(spark, scratch)
        staged_files = write(
            _partition_with_header(lines_df, n_shards if template else 1, header),
            scratch,
            compression,
        )
        if not staged_files:
            staged_files = write(
                _partition_with_header(lines_df, 1, header), scratch, compression
            )
        paths = [
            prefix + format_shard_label(template, n, len(staged_files)) + suffix
            for n in range(len(staged_files))
        ]
        if len(set(paths)) < len(paths):
            raise ValueError(
                f"The template {template!r} gives several shards the same name"
            )
        for path in paths:
            if exists(spark, path):
                raise FileExistsError(path)
        manifest = {
            staged_file.removeprefix(scratch): path
            for staged_file, path in zip(staged_files, paths)
        }
        write_text_atomic(spark, f"{scratch}/{_SHARD_NAMES_FILE}", json.dumps(manifest))

    staging_folder = write_once(
        spark, f"{parent}/{generate_unique_name(staging_prefix)}", stage_shards
    )
    paths = _commit_staged_shards(spark, staging_folder.path)
    staging_folder.remove()
    return paths


def format_shard_label(template: str, shard_index: int, n_shards: int) -> str:
    """Format a shard name template, e.g. ``-SS-of-NN`` becomes ``-03-of-16`` for the fourth of 16 shards."""
    values = {"S": shard_index, "N": n_shards}
    return re.sub(
        "S+|N+", lambda match: str(values[match[0][0]]).zfill(len(match[0])), template
    )


def _commit_staged_shards(spark: SparkSession, folder: str) -> list[str]:
    """Move shards still staged in ``folder`` into place. Return all shard paths, or ``[]`` if none were pending."""
    manifest = json.loads(read_text_file(spark, f"{folder}/{_SHARD_NAMES_FILE}"))
    moves = [
        (folder + staged_file, path)
        for staged_file, path in manifest.items()
        if exists(spark, folder + staged_file)
    ]
    move_all(spark, moves)
    return list(manifest.values()) if moves else []


def _partition_with_header(
    lines_df: DataFrame, n_shards: int, header: str
) -> DataFrame:
    """Return a DataFrame with one partition per shard, each with the header as its first row."""
    line = F.col("line")
    text_df = lines_df.select(
        F.coalesce(named(lines_df.columns[0]), F.lit("")).alias("line")
    )
    if n_shards:
        # Unlike round-robin partitioning, hashing assigns a line to the same shard when its task is retried.
        shard_id = F.pmod(F.xxhash64(line, F.spark_partition_id()), F.lit(n_shards))
        placeholders_df = lines_df.sparkSession.range(0, n_shards, 1, 1).select(
            F.lit(None).cast("string"), "id"
        )
        sharded_df = text_df.withColumn("shard", shard_id).union(placeholders_df)
        text_df = sharded_df.repartitionById(n_shards, F.col("shard").cast("int"))
    # The lower bits of this ID hold the zero-based row number within the partition.
    is_first_row = F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS == 0
    header_and_line = F.array(F.when(is_first_row, header + "\n"), line)
    return text_df.select(F.explode(header_and_line).alias("line")).filter(
        line.isNotNull()
    )


def _write_lines(shards: DataFrame, scratch: str, compression: str) -> list[str]:
    folder = f"{scratch}/{generate_unique_name('drafts')}"
    observation = Observation()
    writer = shards.observe(observation, F.count("*").alias("n_rows")).write
    writer.option("maxRecordsPerFile", 0).text(folder, compression=compression)
    names = (
        list_visible_names(shards.sparkSession, folder)
        if observation.get["n_rows"]
        else []
    )
    return [f"{folder}/{name}" for name in names]


def _write_without_separator(
    shards: DataFrame, scratch: str, compression: str
) -> list[str]:
    """Write one file directly from each task, because Spark's text writer requires a line separator."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"attempt-{TaskContext.get().taskAttemptId()}"
        fs, folder = FileSystem.from_uri(scratch)
        chunks = (
            "".join(batch.column(0).to_pylist()).encode("utf-8") for batch in batches
        )
        with fs.open_output_stream(f"{folder}/{name}") as out:
            out.writelines(
                chunks
                if compression == "none"
                else _compress_chunks(chunks, compression)
            )
        yield pa.record_batch({"name": [name]})

    return [
        f"{scratch}/{row.name}"
        for row in shards.mapInArrow(write_shard, "name string").collect()
    ]


def _compress_chunks(chunks: Iterator[bytes], compression: str) -> Iterator[bytes]:
    compressor = _COMPRESSORS[compression]()
    yield from map(compressor.compress, chunks)
    yield compressor.flush()
