"""Event-time windows, sessions, joins and deduplication on streams.

Each operator takes an ``allowed_delay``, the watermark delay in seconds. A window closes once the stream
has seen an event time that far past its end; its state is then evicted and late rows are dropped. With
``None``, no window closes and no row is dropped until the job is drained. An implausible timestamp
(see ``pipekit.streaming.clock``) fails the query before it can close any window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName, named
from pipekit.functions.time import duration_micros
from pipekit.operators.joins import salted_join
from pipekit.streaming.clock import CLOCK_COLUMN, Clock
from pipekit.streaming.counters import observe_window_row_counts
from pipekit.streaming.run import StreamRun

ALLOWED_DELAY_SECONDS = 120.0


def aggregate_by_window(
    run: StreamRun,
    df: DataFrame,
    time_col: ColumnOrName,
    window_seconds: float,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    allowed_delay: float | None,
) -> DataFrame:
    """Aggregate by tumbling window and key. Each window is emitted once, when it closes."""
    clock = Clock(window_seconds, allowed_delay)
    watermarked_df = clock.attach(df, time_col, run)
    if allowed_delay is not None:
        watermarked_df = observe_window_row_counts(
            watermarked_df, clock.window_end_millis()
        )
    grouped = watermarked_df.groupBy(clock.window().alias("_window"), *keys)
    aggregated_df = grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    bounds = (
        clock.read(f"_window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return aggregated_df.select(*bounds, *keys, *aggregates)


def aggregate_by_session(
    run: StreamRun,
    df: DataFrame,
    time_col: ColumnOrName,
    gap_seconds: float,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    allowed_delay: float | None,
) -> DataFrame:
    """Aggregate by key and session window. A late row that connects two open sessions merges them.

    Rows exactly one gap apart belong to different sessions. Spark would merge them, so it is given a
    gap that is one microsecond shorter, and the microsecond is added back to ``session_end``.
    """
    clock = Clock(gap_seconds, allowed_delay)
    session_window = F.session_window(
        CLOCK_COLUMN, f"{duration_micros(gap_seconds) - 1} microseconds"
    )
    grouped = clock.attach(df, time_col, run).groupBy(*keys, session_window)
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).select(
        *keys,
        clock.read("session_window.start").alias("session_start"),
        clock.read("session_window.end", plus_micros=1).alias("session_end"),
        *aggregates,
    )


def join_in_windows(
    high_volume_df: DataFrame,
    high_volume_time_col: ColumnOrName,
    low_volume_df: DataFrame,
    low_volume_time_col: ColumnOrName,
    window_seconds: float,
    allowed_delay: float | None,
) -> DataFrame:
    """Join a high-volume stream to a low-volume stream by tumbling window, adding ``window_start``.

    Rows are buffered in state, so either side can arrive first. The join is salted to handle skew,
    because at any moment nearly all rows fall into the current window.
    """
    clock = Clock(window_seconds, allowed_delay)
    left_df, right_df = (
        clock.attach(df, time_col)
        .withColumn("_window", clock.window())
        .drop(CLOCK_COLUMN)
        for df, time_col in (
            (high_volume_df, high_volume_time_col),
            (low_volume_df, low_volume_time_col),
        )
    )
    joined_df = salted_join(left_df, right_df, ["_window"])
    return joined_df.withColumn("window_start", clock.read("_window.start")).drop(
        "_window"
    )


def deduplicate_messages(
    df: DataFrame,
    id_col: str,
    time_col: str,
    allowed_delay: float | None,
    n_salts: int = 1,
) -> DataFrame:
    """Deduplicate messages by ``id_col`` and event time, keeping the first occurrence.

    :param n_salts: number of salt buckets. All duplicates of a message are shuffled to one task, which causes
        skew if a stuck producer resends it indefinitely. Values above 1 first deduplicate by input
        partition, at the cost of storing each ID in state twice.
    """
    watermarked_df = Clock(1, allowed_delay).attach(df, time_col)
    if n_salts > 1:
        salted_df = watermarked_df.withColumn("_salt", F.spark_partition_id() % n_salts)
        watermarked_df = salted_df.dropDuplicates([id_col, CLOCK_COLUMN, "_salt"]).drop(
            "_salt"
        )
    return watermarked_df.dropDuplicates([id_col, CLOCK_COLUMN]).drop(CLOCK_COLUMN)


def with_watermark(
    run: StreamRun, df: DataFrame, time_col: str, allowed_delay: float
) -> DataFrame:
    """Convert ``time_col`` to the timezone-aware, watermarked timestamp that Spark's window functions expect.

    Intended for SQL queries. Their watermark starts at the Unix epoch, so earlier rows are treated and counted as late.
    """
    watermarked_df = Clock(1, allowed_delay, runs_ahead=False).attach(df, time_col, run)
    projected_df = watermarked_df.select(
        *(
            F.col(CLOCK_COLUMN).alias(time_col) if name == time_col else named(name)
            for name in df.columns
        )
    )
    # ``observe`` blocks predicate pushdown, so all messages and the end marker advance the watermark.
    return projected_df.observe("messages", F.count("*").alias("message-counter"))
