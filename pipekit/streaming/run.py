"""Manage the queries, checkpoints and lifecycle of a streaming job run."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from enum import StrEnum
from typing import NamedTuple, Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from pipekit.session import session_settings
from pipekit.sources.storage import (
    exists,
    make_folder,
    read_text_file,
    repartition_single_file,
    generate_unique_name,
    list_visible_names,
    write_text_atomic,
)
from pipekit.sources.topics import is_kafka, stream_lines, stream_topic
from pipekit.streaming.counters import (
    PROGRESS_RETENTION_CONF,
    ReportedTotals,
    StoredTotals,
)
from pipekit.streaming.settings import get_default_state_conf

_LOG = logging.getLogger(__name__)
_POLL_SECONDS = 5


class Until(StrEnum):
    """Termination condition for a run."""

    STOPPED = "stopped"
    """Process new input until explicitly stopped."""
    CAUGHT_UP = "caught-up"
    """Process the currently available input. Open windows stay in the checkpoint for the next run."""
    DRAINED = "drained"
    """Process the rest of a finished input, then finalize all windows and sessions."""


class Batch(NamedTuple):
    """A micro-batch. ``number`` and ``change_id`` stay the same if Spark replays it after a failure."""

    rows: DataFrame
    number: int
    change_id: str

    def with_rows(self, df: DataFrame) -> Self:
        """Return a copy of this micro-batch with its rows replaced by a derived DataFrame."""
        return self._replace(rows=df)


Sink = Callable[[Batch], None]


class StreamRun:
    """Context manager that starts a job's streaming queries and awaits their termination on exit.

    A later run with the same ``checkpoint`` resumes where this one stopped.

    :param limits: source options that limit micro-batch size, such as ``maxBytesPerTrigger``.
    :param interval_seconds: the trigger interval, used only with ``Until.STOPPED``.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        until: Until = Until.STOPPED,
        limits: Mapping[str, int] | None = None,
        interval_seconds: int = 10,
    ):
        self.spark = spark
        self.checkpoint = checkpoint
        self.until = Until(until)
        self._limits = dict(limits or {})
        self._interval_seconds = interval_seconds
        self._starters: dict[str, Callable[[], StreamingQuery]] = {}
        self._queries: dict[str, StreamingQuery] = {}
        self._reported: dict[str, ReportedTotals] = {}
        self._counted: list[StoredTotals] = []
        self._final_steps: list[Callable[[], None]] = []
        self._listeners: list[Callable[[str, StreamingQueryProgress], None]] = []
        self._end_folder = f"{checkpoint}/end-of-input"
        self._was_stopped = False

        if not exists(spark, f"{checkpoint}/job-id"):
            write_text_atomic(
                spark, f"{checkpoint}/job-id", generate_unique_name("job")
            )
        self.job_id = read_text_file(spark, f"{checkpoint}/job-id")
        if exists(spark, f"{self._end_folder}/marker"):
            if self.until != Until.DRAINED:
                raise ValueError(
                    f"The job at {checkpoint} was drained; start again with a new checkpoint"
                )
            # A previous run wrote the end marker. Disable rate limits so it is not read before any remaining input.
            self._limits = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
                if (
                    self.until == Until.DRAINED
                    and self._limits
                    and not self._was_stopped
                ):
                    self._mark_end()
                    self._queries = {
                        name: start_query()
                        for name, start_query in self._starters.items()
                    }
                    self._wait()
                if self.until == Until.DRAINED and not self._was_stopped:
                    for callback in self._final_steps:
                        callback()
        finally:
            self.stop()
            self._report_progress()

    @property
    def counters(self) -> Counter[str]:
        """Totals across all runs of the job: counter sinks, late rows and observed integer metrics."""
        totals = Counter()
        for tracker in [*self._counted, *self._reported.values()]:
            totals.update(tracker.totals)
        return totals

    def counter_sink(self, name: str, aggregates: Mapping[str, Column]) -> Sink:
        """Return a sink that adds integer aggregates of each micro-batch to the job's ``counters``.

        Totals are persisted before Spark commits the batch, so it is counted exactly once even if the job is killed.
        """
        stored_totals = StoredTotals(
            self.spark, f"{self.checkpoint}/counter-sinks/{name}"
        )
        self._counted.append(stored_totals)
        return lambda batch: stored_totals.add(
            batch.number,
            dict(zip(aggregates, batch.rows.agg(*aggregates.values()).first())),
        )

    def read_topic(self, address: str, schema: str) -> DataFrame:
        """Read a topic as a stream, applying this run's rate limits."""
        return stream_topic(self.spark, address, schema, self._limits)

    def read_raw_topic(self, address: str, schema: str) -> DataFrame:
        """Like ``read_topic``, but repartition single-file input so that expensive parsing uses all cores."""
        messages_df = self.read_topic(address, schema)
        return (
            messages_df
            if is_kafka(address)
            else repartition_single_file(messages_df, address)
        )

    def read_lines(self, pattern: str) -> DataFrame:
        """Read text files as a stream, applying this run's rate limits."""
        return stream_lines(self.spark, pattern, self._limits)

    def end_marker(self) -> DataFrame:
        """Return a stream that emits a single row, with or after the last input, when the job is drained."""
        make_folder(self.spark, self._end_folder)
        return self.spark.readStream.text(self._end_folder)

    def takes_all_at_once(self, name: str) -> bool:
        """Return whether the query runs as a single micro-batch. The result is stable across restarts."""
        flag_path = f"{self.checkpoint}/single-batch/{name}"
        if exists(self.spark, flag_path):
            return True
        if (
            self.until != Until.DRAINED
            or self._limits
            or exists(self.spark, self._query_checkpoint(name))
        ):
            return False
        self._mark_end()
        write_text_atomic(self.spark, flag_path, "")
        return True

    def store(
        self,
        name: str,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Start a query that appends ``df`` to a dedicated Parquet folder using Spark's file sink.

        Read the output from the folder root, so that the sink's metadata log excludes files from failed tasks.

        :param name: identifies the query's checkpoint, so it must stay the same across runs.
        :param settings: Spark settings that apply only to this query.
        """
        has_output = list_visible_names(self.spark, folder) or list_visible_names(
            self.spark, f"{folder}/_spark_metadata"
        )
        if has_output and not exists(self.spark, self._query_checkpoint(name)):
            # The sink would hide the existing files, or skip new batches as already committed.
            raise FileExistsError(f"{folder} holds output that this job did not write")
        writer = (
            df.writeStream.format("parquet")
            .option("path", folder)
            .partitionBy(list(partition_by))
        )
        self._launch(name, writer, settings)

    def start(
        self,
        name: str,
        df: DataFrame,
        sink: Sink,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Like ``store``, but pass each micro-batch of ``df`` to ``sink`` using ``foreachBatch``."""
        label = self._query_label(name)
        writer = df.writeStream.foreachBatch(
            lambda batch_df, batch_id: sink(
                Batch(batch_df, batch_id, f"{label}_{batch_id}")
            )
        )
        self._launch(name, writer.outputMode(mode), settings)

    def catch_up(self, *names: str) -> None:
        """Wait for the named queries (default: all started so far) to finish, so later ones see their output.

        This is a no-op with ``Until.STOPPED``, where downstream queries pick up new output as it arrives.
        """
        if self.until != Until.STOPPED:
            self._wait(names)

    def when_drained(self, callback: Callable[[], None]) -> None:
        """Register ``callback`` to run after all queries have been drained."""
        self._final_steps.append(callback)

    def on_progress(
        self, listener: Callable[[str, StreamingQueryProgress], None]
    ) -> None:
        """Register ``listener`` to receive the query name and progress report after each micro-batch."""
        self._listeners.append(listener)

    def stop(self) -> None:
        """Stop all queries. May be called from a listener or from another thread."""
        self._was_stopped = True
        for query in self._queries.values():
            query.stop()

    def _query_label(self, name: str) -> str:
        return f"{self.job_id}_{name}"

    def _query_checkpoint(self, name: str) -> str:
        return f"{self.checkpoint}/queries/{name}"

    def _launch(
        self, name: str, writer: DataStreamWriter, settings: Mapping[str, str] | None
    ) -> None:
        if name in self._starters:
            raise ValueError(f"The run already has a query named {name!r}")
        writer.queryName(self._query_label(name)).option(
            "checkpointLocation", self._query_checkpoint(name)
        )
        if self.until == Until.STOPPED:
            writer.trigger(processingTime=f"{self._interval_seconds} seconds")
        else:
            writer.trigger(availableNow=True)

        def start_query() -> StreamingQuery:
            # A query keeps a snapshot of the session settings it was started with.
            with session_settings(
                self.spark,
                {
                    **PROGRESS_RETENTION_CONF,
                    **get_default_state_conf(self.spark),
                    **(settings or {}),
                },
            ):
                return writer.start()

        if self.until == Until.DRAINED and not self._limits:
            # One micro-batch reads all remaining input, so the end marker can be in the same batch.
            self._mark_end()
        totals_folder = f"{self.checkpoint}/counters/{name}"
        self._reported[name] = ReportedTotals(
            self.spark, totals_folder, self._query_checkpoint(name)
        )
        self._queries[name] = start_query()
        self._starters[name] = start_query

    def _mark_end(self) -> None:
        if not exists(self.spark, f"{self._end_folder}/marker"):
            write_text_atomic(self.spark, f"{self._end_folder}/marker", "end\n")

    def _wait(self, names: Sequence[str] = ()) -> None:
        while True:
            active_queries = [
                self._queries[name]
                for name in names or self._queries
                if self._queries[name].isActive
            ]
            self._report_progress()
            for query in self._queries.values():
                if error := query.exception():
                    raise error
            if not active_queries:
                return
            with suppress(StreamingQueryException):
                active_queries[0].awaitTermination(_POLL_SECONDS)

    def _report_progress(self) -> None:
        for name, query in self._queries.items():
            for progress in self._reported[name].follow(query):
                log_args = (
                    name,
                    progress.batchId,
                    progress.numInputRows,
                    progress.batchDuration,
                )
                _LOG.info("Query %s finished batch %d: %d rows in %d ms", *log_args)
                for listener in self._listeners:
                    listener(name, progress)
