"""Topic delivery metrics, computed from archives that record each message's ``arrival_time``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipekit.functions.numbers import round_down
from pipekit.functions.time import (
    MICROS_PER_SECOND,
    MINUTE,
    duration_micros,
    epoch_micros,
    seconds_between,
)
from pipekit.operators.ordered import with_preceding_aggregates
from pipekit.operators.routing import union_labelled
from pipekit.operators.windows import aggregate_windows

_MESSAGE_METADATA_COLUMNS = ["message_id", "publish_time", "arrival_time"]


def report_deliveries(
    topics: Mapping[str, DataFrame], slow_seconds: float = MINUTE
) -> DataFrame:
    """Compute message counts, redelivery counts and delivery latency per topic and publish minute."""
    deliveries = union_labelled(
        {name: df.select(*_MESSAGE_METADATA_COLUMNS) for name, df in topics.items()},
        "topic",
    )
    messages = deliveries.groupBy("topic", *_MESSAGE_METADATA_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    delays = messages.withColumn(
        "delay", seconds_between("publish_time", "arrival_time")
    )
    aggregates = {
        "n_messages": F.count("*"),
        "n_redelivered": F.sum(F.col("copies") - 1),
        "n_slow": F.count_if(F.col("delay") > slow_seconds),
        "mean_delay": F.avg("delay"),
        "max_delay": F.max("delay"),
    }
    minute_stats = aggregate_windows(
        delays, "publish_time", MINUTE, ["topic"], aggregates
    )
    return minute_stats.select(
        "topic", F.col("window_start").alias("minute_start"), *aggregates
    )


def audit_lateness(
    messages: DataFrame, window_seconds: float, delays: Sequence[int]
) -> DataFrame:
    """Count late messages and affected windows for each candidate watermark delay.

    A message is late if another message arrived strictly earlier and was published at least that
    delay after the end of the late message's window. Simultaneous arrivals are ordered by publish
    time, so they cannot make each other late.
    """
    window_micros = duration_micros(window_seconds)
    timestamps = messages.select(
        epoch_micros("arrival_time").alias("arrived"),
        epoch_micros("publish_time").alias("published"),
        "message_id",
    )
    with_progress = with_preceding_aggregates(
        timestamps, [], timestamps.columns, {"progress": (F.max, F.col("published"))}
    )
    window_end = round_down("published", window_micros) + window_micros
    lateness = F.col("progress") - window_end
    late_counts = {
        f"late_{i}": F.count_if(lateness >= delay * MICROS_PER_SECOND)
        for i, delay in enumerate(delays)
    }
    windows = with_progress.groupBy(window_end).agg(
        F.count("*").alias("n_messages"), *(c.alias(n) for n, c in late_counts.items())
    )
    delay_summaries = (
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum("n_messages")).alias("n_messages"),
            F.zeroifnull(F.sum(name)).alias("n_late"),
            F.count_if(F.col(name) > 0).alias("n_windows"),
        )
        for delay, name in zip(delays, late_counts)
    )
    return windows.agg(F.array(*delay_summaries).alias("verdicts")).select(
        F.inline("verdicts")
    )
