"""Event-time windowing for batch data. See ``pipekit.streaming.windows`` for the streaming equivalents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName, as_column
from pipekit.functions.numbers import floor_div, round_down
from pipekit.functions.time import (
    duration_micros,
    epoch_micros,
    from_epoch_micros,
    micros_between,
    plus_seconds,
    window_start,
)

_TICKS_PER_BLOCK = 1_024


def assign_windows(
    df: DataFrame, time_col: ColumnOrName, window_seconds: float
) -> DataFrame:
    """Add ``window_start`` (inclusive) and ``window_end`` (exclusive). Both are null for a null timestamp."""
    with_start_df = df.withColumn(
        "window_start", window_start(time_col, window_seconds)
    )
    return with_start_df.withColumn(
        "window_end", plus_seconds("window_start", window_seconds)
    )


def aggregate_windows(
    df: DataFrame,
    time_col: ColumnOrName,
    window_seconds: float,
    keys: Sequence[str],
    agg_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate per tumbling window and key. Rows with null timestamps and empty windows are omitted."""
    start_micros = round_down(epoch_micros(time_col), duration_micros(window_seconds))
    non_null_df = df.filter(as_column(time_col).isNotNull())
    agg_df = non_null_df.groupBy(start_micros.alias("_start"), *keys).agg(
        *(a.alias(n) for n, a in agg_exprs.items())
    )
    start_ts = from_epoch_micros("_start")
    bounds = [
        start_ts.alias("window_start"),
        plus_seconds(start_ts, window_seconds).alias("window_end"),
    ]
    return agg_df.select(*bounds, *keys, *agg_exprs)


def sliding_sums(
    df: DataFrame,
    time_col: ColumnOrName,
    window_seconds: float,
    slide_seconds: float,
    keys: Sequence[str],
    sum_cols: Mapping[str, Column],
) -> DataFrame:
    """Sum values per key over sliding windows of ``window_seconds`` that start every ``slide_seconds``.

    Rows are pre-aggregated per slide interval, so only partial sums are replicated across overlapping windows.
    """
    size = duration_micros(window_seconds)
    slide = duration_micros(slide_seconds)
    if size % slide:
        raise ValueError(
            f"A window of {window_seconds} seconds is no whole number of steps of {slide_seconds}"
        )
    partial_df = aggregate_windows(
        df,
        time_col,
        slide_seconds,
        keys,
        {name: F.sum(col) for name, col in sum_cols.items()},
    )
    exploded_df = partial_df.withColumn(
        "_back", F.explode(F.sequence(F.lit(0), F.lit(size - slide), F.lit(slide)))
    )
    start_ts = from_epoch_micros(epoch_micros("window_start") - F.col("_back"))
    grouped = exploded_df.groupBy(
        start_ts.alias("window_start"),
        plus_seconds(start_ts, window_seconds).alias("window_end"),
        *keys,
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in sum_cols))


def aggregate_sessions(
    df: DataFrame,
    time_col: ColumnOrName,
    gap_seconds: float,
    keys: Sequence[str],
    sum_cols: Mapping[str, Column],
) -> DataFrame:
    """Sum values per key and session window, adding ``session_start`` and ``session_end``.

    Consecutive rows belong to the same session if they are less than ``gap_seconds`` apart. A session
    ends ``gap_seconds`` after its last row.
    """
    spans_df = _activity_spans(df, time_col, gap_seconds, keys, sum_cols)
    is_new_session = F.isnull("_before") | _is_session_start(gap_seconds)
    key_window = Window.partitionBy(*keys).orderBy("_first")
    sessions_df = spans_df.withColumn(
        "session_start", F.max(F.when(is_new_session, F.col("_first"))).over(key_window)
    )
    return sessions_df.groupBy(*keys, "session_start").agg(
        plus_seconds(F.max("_last"), gap_seconds).alias("session_end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def find_gaps(
    df: DataFrame, time_col: ColumnOrName, gap_seconds: float, keys: Sequence[str]
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each key's consecutive events at least ``gap_seconds`` apart."""
    gaps_df = _activity_spans(df, time_col, gap_seconds, keys, {}).filter(
        _is_session_start(gap_seconds)
    )
    return gaps_df.select(
        *keys, F.col("_before").alias("gap_start"), F.col("_first").alias("gap_end")
    )


def count_open_intervals(
    intervals_df: DataFrame, start_col: str, end_col: str, tick_seconds: float
) -> DataFrame:
    """Count the intervals that have started but not yet ended (``n_open``), sampled every ``tick_seconds``.

    Ticks with no open intervals are omitted. Each interval becomes a +1 and a -1 delta in every
    block of ticks it overlaps, so running totals can be computed independently per block.
    """
    tick_micros = duration_micros(tick_seconds)
    first, last, block, tick = (
        F.col(name) for name in ("first", "last", "block", "tick")
    )
    tick_ranges_df = intervals_df.select(
        floor_div(epoch_micros(start_col) + (tick_micros - 1), tick_micros).alias(
            "first"
        ),
        floor_div(epoch_micros(end_col) - 1, tick_micros).alias("last"),
    ).filter(first <= last)

    blocks = F.sequence(
        floor_div(first, _TICKS_PER_BLOCK), floor_div(last, _TICKS_PER_BLOCK)
    )
    start_tick = F.greatest(first, block * _TICKS_PER_BLOCK)
    end_tick = F.least(last + 1, (block + 1) * _TICKS_PER_BLOCK)
    deltas = F.stack(F.lit(2), start_tick, F.lit(1), end_tick, F.lit(-1)).alias(
        "tick", "change"
    )
    deltas_df = tick_ranges_df.withColumn("block", F.explode(blocks)).select(
        "block", deltas
    )

    block_window = Window.partitionBy("block").orderBy("tick")
    running_totals_df = (
        deltas_df.groupBy("block", "tick")
        .agg(F.sum("change").alias("change"))
        .select(
            "tick",
            F.lead("tick").over(block_window).alias("next_change"),
            F.sum("change").over(block_window).alias("n_open"),
        )
    )
    ticks = F.explode(F.sequence(tick, F.col("next_change") - 1))
    filled_df = running_totals_df.filter("n_open > 0").select(
        ticks.alias("tick"), "n_open"
    )
    return filled_df.select(
        from_epoch_micros(tick * tick_micros).alias("tick"), "n_open"
    )


def _activity_spans(
    df: DataFrame,
    time_col: ColumnOrName,
    gap_seconds: float,
    keys: Sequence[str],
    sum_cols: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate events to one row per key and non-empty time bucket of ``gap_seconds``.

    A session gap cannot fit inside a bucket, so its ``_first`` and ``_last`` timestamps are sufficient,
    and even hot keys reduce to a few rows. ``_before`` is the last timestamp in the key's previous bucket.
    """
    bucket = floor_div(epoch_micros(time_col), duration_micros(gap_seconds))
    spans_df = (
        df.filter(as_column(time_col).isNotNull())
        .groupBy(*keys, bucket.alias("_stretch"))
        .agg(
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
            *(F.sum(col).alias(name) for name, col in sum_cols.items()),
        )
    )
    return spans_df.withColumn(
        "_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_first"))
    )


def _is_session_start(gap_seconds: float) -> Column:
    return micros_between("_before", "_first") >= duration_micros(gap_seconds)
