"""Record streaming job health metrics in a table for dashboards and alerts."""

import time
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import as_type
from pipekit.sources.storage import cached
from pipekit.sources.tables import create_table, create_literal_df
from pipekit.sources.topics import stream_topic
from pipekit.streaming.run import Batch, Sink, StreamRun
from pipekit.streaming.sinks import to_table

MESSAGE_COUNTER = "message-counter"
ARRIVAL_COUNTER = "arrival-counter"
METRICS_SCHEMA = (
    "batch_id bigint, measured_at timestamp_ntz, n_messages bigint, batch_seconds double, "
    "input_per_second double, processed_per_second double, backlog_messages bigint, "
    "freshness_seconds double, counter string, counter_increase bigint, counter_total bigint"
)


def count_arrivals(run: StreamRun, address: str, schema: str) -> None:
    """Start a query that counts each message in a topic once on arrival, ignoring the run's rate limits."""
    counter_sink = run.counter_sink("arrivals", {ARRIVAL_COUNTER: F.count("*")})
    run.start(
        "arrivals",
        stream_topic(run.spark, address, schema, limits={}).select(),
        counter_sink,
    )
    run.catch_up("arrivals")


def with_batch_metrics(
    run: StreamRun,
    sink: Sink,
    table: str,
    counter: str,
    increment: Column,
    clock: Column,
) -> Sink:
    """Wrap ``sink`` to append a metrics row to ``table`` for each micro-batch of messages.

    ``sink`` must update ``MESSAGE_COUNTER`` and ``counter``, whose aggregate expression is ``increment``. The
    backlog is the ``count_arrivals`` total minus the processed messages. ``freshness_seconds`` is the age of the
    batch's latest message, and ``input_per_second`` is the rate at which its messages were published.

    :param clock: a column whose maximum in a batch is used as the current time: ``processing_time()``, or
        the message arrival time for a replay.
    """
    create_table(run.spark, table, as_type(METRICS_SCHEMA))
    append_metrics = to_table(run.spark, table)
    aggregates = (
        F.count("*"),
        increment,
        F.min("publish_time"),
        F.max("publish_time"),
        F.max(clock),
    )

    def build_metrics(batch: Batch, batch_seconds: float) -> DataFrame:
        n_messages, counter_increase, min_publish_time, max_publish_time, now = (
            batch.rows.agg(*aggregates).first()
        )
        totals = run.counters
        publish_span_seconds = _seconds_between(min_publish_time, max_publish_time)
        row = (
            batch.number,
            now,
            n_messages,
            batch_seconds,
            n_messages / publish_span_seconds if publish_span_seconds else None,
            n_messages / batch_seconds,
            max(totals[ARRIVAL_COUNTER] - totals[MESSAGE_COUNTER], 0),
            _seconds_between(max_publish_time, now),
            counter,
            counter_increase,
            totals[counter],
        )
        return create_literal_df(run.spark, [row], METRICS_SCHEMA)

    def write_batch(batch: Batch) -> None:
        start_time = time.perf_counter()
        with cached(batch.rows):
            sink(batch)
            append_metrics(
                batch.with_rows(build_metrics(batch, time.perf_counter() - start_time))
            )

    return write_batch


def _seconds_between(start: datetime | None, end: datetime | None) -> float | None:
    return None if start is None or end is None else (end - start).total_seconds()
