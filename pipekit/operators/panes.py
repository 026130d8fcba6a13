"""Count-triggered panes: split each session into consecutive groups of a fixed number of rows.

The operators work on *entries*, each representing an interval of one key's activity:

=========== ===================================================================================
``key``     the session key
``at``      the start time, in microseconds; ``seq``, ``digest`` and ``copy`` break ties
``last``    the end time
``n_rows``  the number of rows not yet emitted in an earlier pane
``n_fired`` the number of panes already fired
``item``    the row's payload, if the entry is a single row
=========== ===================================================================================

An entry can be a single row, a session left open by an earlier micro-batch, or a summary of the
preceding slices when a hot key is split into slices (see ``pipekit.operators.ordered``).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pipekit.functions.numbers import floor_div
from pipekit.functions.time import duration_micros, epoch_micros, from_epoch_micros
from pipekit.operators.ordered import ROWS_PER_SLICE, SLICE, Slicing, slice_hot_keys
from pipekit.sources.storage import materialize

_ORDER_COLUMNS = ["at", "seq", "digest", "copy"]


@dataclass(frozen=True)
class PaneSpec:
    """Configuration for panes of ``size`` rows per ``key`` and session, ordered by ``time`` and ``tiebreak``.

    A session is a sequence of rows, each less than ``gap_seconds`` after the previous one. ``tiebreak``
    is a non-null integer column. A pane contains the selected ``columns`` of its rows.
    """

    key: str
    time: str
    tiebreak: str
    columns: Sequence[str]
    size: int
    gap_seconds: float
    rows_per_slice: int = ROWS_PER_SLICE

    def __post_init__(self):
        duration_micros(self.gap_seconds)
        if self.size < 1:
            raise ValueError(f"A pane holds at least one row, got {self.size}")


def session_panes(df: DataFrame, spec: PaneSpec) -> DataFrame:
    """Sessionize a batch DataFrame and split each session into panes. Rows with a null key or time are dropped.

    Each pane has the key, ``session_start``, its ``pane_index`` within the session, its ordered
    ``rows``, and ``complete``, which is false for a partial pane at the end of a session. The input is
    scanned several times, so materialize it first if it is expensive to compute.
    """
    entries_df, slicing = slice_entries(as_entries(df, spec), spec, materialize)
    return as_panes(group_entries(entries_df, spec, slicing), spec)


def entry_columns(spec: PaneSpec) -> dict[str, Column]:
    """Return an entry's key, ordering and payload expressions. The digest breaks ties between distinct rows."""
    return {
        "key": F.col(spec.key),
        "at": epoch_micros(spec.time),
        "seq": F.col(spec.tiebreak).cast("bigint"),
        "digest": F.xxhash64(*spec.columns, *map(F.isnull, spec.columns)),
        "copy": F.lit(0).cast("bigint"),
        "item": F.struct(*spec.columns),
    }


def as_entries(df: DataFrame, spec: PaneSpec) -> DataFrame:
    """Convert each row with a non-null key and time to an entry."""
    valid_df = df.filter(F.isnotnull(spec.key) & F.isnotnull(spec.time))
    return _as_single_row_entries(
        valid_df.select(
            *(expr.alias(name) for name, expr in entry_columns(spec).items())
        )
    )


def slice_entries(
    entries_df: DataFrame,
    spec: PaneSpec,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, Slicing | None]:
    """Return the entries to use downstream and the slice boundaries for their hot keys, if any.

    If a row is heavily duplicated, entries get unique IDs so the duplicates can be split across slices.
    The IDs could change on recomputation, so ``materialize_fn`` must write the entries to storage.
    """
    slicing = slice_hot_keys(entries_df, ["key"], _ORDER_COLUMNS, spec.rows_per_slice)
    if slicing and slicing.has_ties:
        entries_df = materialize_fn(
            entries_df.withColumn("copy", F.monotonically_increasing_id())
        )
        slicing = slice_hot_keys(
            entries_df, ["key"], _ORDER_COLUMNS, spec.rows_per_slice
        )
    return entries_df, slicing


def group_entries(
    entries_df: DataFrame, spec: PaneSpec, slicing: Slicing | None
) -> DataFrame:
    """Aggregate entries into groups of at most ``spec.size`` rows.

    Each group has ``key``, ``session_start``, ``pane_index``, ``last``, ``n_fired`` and ``members``.
    Entries with no row payload form one additional group per session, with empty ``members``.
    """
    if slicing is None:
        sessionized_df = _accumulate_sessions(
            entries_df, Window.partitionBy("key").orderBy(*_ORDER_COLUMNS), spec
        )
    else:
        sliced_df = slicing.label(entries_df)
        carry_df = _carry_over_sessions(
            sliced_df.filter(slicing.is_cut), spec
        ).withColumn("carried", F.lit(True))
        combined_df = sliced_df.unionByName(carry_df, allowMissingColumns=True)
        slice_window = Window.partitionBy("key", SLICE).orderBy(
            F.desc("carried"), *_ORDER_COLUMNS
        )
        sessionized_df = _accumulate_sessions(combined_df, slice_window, spec).filter(
            F.isnull("carried")
        )

    is_row = F.isnotnull("item")
    pane_offset = F.when(is_row, floor_div(F.col("n_rows") - 1, spec.size))
    groups_df = sessionized_df.groupBy(
        "key", "session_start", pane_offset.alias("number")
    ).agg(
        F.max("last").alias("last"),
        F.max("n_fired").alias("n_fired"),
        F.sort_array(
            F.collect_list(F.when(is_row, F.struct(*_ORDER_COLUMNS, "item")))
        ).alias("members"),
    )
    return groups_df.withColumn("pane_index", F.col("n_fired") + F.col("number")).drop(
        "number"
    )


def as_panes(groups_df: DataFrame, spec: PaneSpec) -> DataFrame:
    """Convert non-empty groups to the output schema described in ``session_panes``."""
    return groups_df.filter(F.size("members") > 0).select(
        F.col("key").alias(spec.key),
        from_epoch_micros("session_start").alias("session_start"),
        "pane_index",
        is_full(spec).alias("complete"),
        F.col("members.item").alias("rows"),
    )


def is_full(spec: PaneSpec) -> Column:
    """Return a predicate for groups with enough members to fire a pane."""
    return F.size("members") == spec.size


def sessions_as_entries(df: DataFrame) -> DataFrame:
    """Convert open sessions to entries: one per session, plus one per buffered row in ``members``."""
    state_df = df.selectExpr(
        "key", "session_start AS at", "last", "0L AS n_rows", "n_fired"
    )
    return _as_single_row_entries(df.select("key", F.inline("members"))).unionByName(
        state_df, allowMissingColumns=True
    )


def _as_single_row_entries(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "at AS last", "1L AS n_rows", "0L AS n_fired")


def _accumulate_sessions(
    entries_df: DataFrame, window: WindowSpec, spec: PaneSpec
) -> DataFrame:
    """Add ``session_start``, and replace ``last`` and the counts with running aggregates per session."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ("n_rows", "n_fired")
    running_df = entries_df.withColumns(
        {
            "reach": F.max("last").over(preceding_window),
            **{f"all_{c}": F.sum(c).over(running_window) for c in counts},
        }
    )
    is_new_session = F.isnull("reach") | (
        F.col("at") - F.col("reach") >= duration_micros(spec.gap_seconds)
    )

    def at_session_start(value: Column) -> Column:
        return F.max(F.when(is_new_session, value)).over(running_window)

    totals = {
        c: F.col(f"all_{c}") - at_session_start(F.col(f"all_{c}") - F.col(c))
        for c in counts
    }
    bounds = {
        "session_start": at_session_start(F.col("at")),
        "last": F.greatest("last", "reach"),
    }
    return running_df.withColumns(bounds | totals).drop(
        "reach", *(f"all_{c}" for c in counts)
    )


def _carry_over_sessions(sliced_df: DataFrame, spec: PaneSpec) -> DataFrame:
    """Return one entry per slice after a key's first, summarizing the last session of the preceding slices."""
    time_bucket = floor_div("at", duration_micros(spec.gap_seconds))
    buckets_df = sliced_df.groupBy("key", SLICE, time_bucket.alias("stretch")).agg(
        F.min("at").alias("at"),
        F.max("last").alias("last"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_fired").alias("n_fired"),
    )
    window = Window.partitionBy("key").orderBy(SLICE, "at")
    sessionized_df = _accumulate_sessions(buckets_df, window, spec).withColumn(
        "next", F.lead(SLICE).over(window)
    )
    return sessionized_df.filter(F.col("next") != F.col(SLICE)).select(
        "key",
        F.col("next").alias(SLICE),
        F.col("session_start").alias("at"),
        "last",
        "n_rows",
        "n_fired",
    )
