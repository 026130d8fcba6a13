"""Idempotent sinks for ``StreamRun.start``. Replayed micro-batches are not rewritten, except to Kafka.

Use them for queries with multiple outputs, and for tables and topics shared with other writers. A query
with a single dedicated output folder uses Spark's file sink through ``StreamRun.store``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pipekit.session import run_concurrently
from pipekit.sources.commits import VersionedFolder, append_once
from pipekit.sources.storage import TempFolder, cached, make_folder
from pipekit.sources.tables import TableAppender
from pipekit.sources.topics import is_kafka, publish
from pipekit.sources.upserts import UpsertTable
from pipekit.streaming.run import Batch, Sink

Transform = Callable[[DataFrame], DataFrame]


def to_folder(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> Sink:
    """Return a sink that appends to a Parquet folder."""
    make_folder(spark, folder)
    return _make_append_sink(
        lambda rows, change_id: append_once(rows, folder, change_id, partition_by)
    )


def to_topic(spark: SparkSession, address: str) -> Sink:
    """Return a sink that publishes to a topic. Delivery is at-least-once for Kafka and exactly-once otherwise."""
    if is_kafka(address):
        return lambda batch: publish(batch.rows, address, batch.change_id)
    return to_folder(spark, address)


def to_table(spark: SparkSession, table: str) -> Sink:
    """Append to a table. Raises at once if the table does not exist."""
    return _make_append_sink(TableAppender(spark, table).append)


def to_upsert_table(table: UpsertTable) -> Sink:
    """Return a sink that upserts into a keyed table and cleans up old versions so they do not accumulate."""

    def write_batch(batch: Batch) -> None:
        if table.has_applied(batch.change_id):
            _materialize_replayed_batch(batch)
        else:
            table.upsert(batch.rows, batch.change_id)
            table.tidy()

    return write_batch


def to_versions(versioned_folder: VersionedFolder) -> Sink:
    """Return a sink that keeps only the latest snapshot of a query that emits its full result in every micro-batch."""

    def write_batch(batch: Batch) -> None:
        if versioned_folder.latest() == batch.number:
            _materialize_replayed_batch(batch)
        else:
            versioned_folder.write(batch.number, batch.rows.write.parquet)

    return write_batch


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the identity transform for a ``fan_out`` branch."""
    return rows


def fan_out(*branches: tuple[Transform, Sink]) -> Sink:
    """Return a sink that caches each batch and writes it to several sinks concurrently, each with its own transform."""

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as cached_df:
            writes = (
                partial(sink, batch.with_rows(transform(cached_df)))
                for transform, sink in branches
            )
            run_concurrently(cached_df.sparkSession, *writes)

    return write_batch


def _make_append_sink(append: Callable[[DataFrame, str], TempFolder | None]) -> Sink:
    """Wrap an idempotent append function as a sink.

    Spark replays only the last micro-batch, so each commit marker is removed when the next batch arrives.
    """
    commit_markers: list[TempFolder] = []

    def write_batch(batch: Batch) -> None:
        if commit_markers:
            commit_markers.pop().remove()
        if commit_marker := append(batch.rows, batch.change_id):
            commit_markers.append(commit_marker)
        else:
            _materialize_replayed_batch(batch)

    return write_batch


def _materialize_replayed_batch(batch: Batch) -> None:
    """Evaluate a replayed micro-batch with a no-op write so that stateful operators commit their state."""
    batch.rows.write.format("noop").mode("append").save()
