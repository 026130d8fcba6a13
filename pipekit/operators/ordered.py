"""Skew-resistant window aggregates over each key's preceding rows.

A plain window function sorts all rows of a key in one task. This module detects hot keys by sampling
and range-partitions each into *slices* of consecutive rows. Each slice is its own window partition,
starting with a carry-over row that aggregates the preceding slices. Sampling never affects the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName, as_column
from pipekit.session import shuffle_partitions
from pipekit.sources.tables import create_literal_df

ROWS_PER_SLICE = 20_000
SLICE = "_slice"

_SAMPLES_PER_SLICE = 10
_SAMPLE_BUCKETS_PER_TASK = 4
_MIN_SAMPLE_BUCKETS = 256
_CARRIED = "_carried"

Merge = Callable[[Column], Column]


@dataclass(frozen=True)
class Slicing:
    """Range boundaries that split hot keys into slices.

    :param position: a struct of a row's key hash and its ordering values.
    :param cuts: the boundary positions, in ascending order.
    """

    position: Column
    cuts: Sequence[Row]

    @property
    def is_cut(self) -> Column:
        """Whether a row's key is split into multiple slices."""
        return self.position["key"].isin({boundary.key for boundary in self.cuts})

    @property
    def has_ties(self) -> bool:
        """Whether any boundary is duplicated, meaning many rows share a position and cannot be split."""
        return len(set(self.cuts)) < len(self.cuts)

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of boundaries before it, found by binary search."""
        schema = df.select(F.array(self.position).alias("cuts")).schema
        boundaries = create_literal_df(df.sparkSession, [[self.cuts]], schema).scalar()
        sliced_df = df.withColumns(
            {"_cuts": boundaries, "_position": self.position, SLICE: F.lit(0)}
        )
        for power in reversed(range(len(self.cuts).bit_length())):
            candidate = f"{SLICE} + {2**power}"
            slice_index = F.expr(
                f"if(get(_cuts, {candidate} - 1) < _position, {candidate}, {SLICE})"
            )
            sliced_df = sliced_df.withColumn(SLICE, slice_index)
        return sliced_df.drop("_cuts", "_position")


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> Slicing | None:
    """Compute slice boundaries for hot keys, or return None if there are no hot keys.

    Scans the key and ordering columns once, and collects a few boundaries per shuffle partition.

    :param order_by: non-null integer columns, sorted ascending.
    :param rows_per_slice: keys with at most this many estimated rows are not split.
    """
    order_cols = (
        as_column(column).cast("bigint").alias(f"order_{n}")
        for n, column in enumerate(order_by)
    )
    position = F.struct(F.xxhash64(F.lit(0), *keys).alias("key"), *order_cols)
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    boundaries = []
    for _, group in groupby(
        _bounded_sample(df, position, fraction), key=lambda sample: sample.position.key
    ):
        samples = list(group)
        if (
            len(samples) > 1
            and sum(sample.n_drawn for sample in samples) / fraction > rows_per_slice
        ):
            boundaries += [sample.position for sample in samples]
    return Slicing(position, boundaries) if boundaries else None


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggs: Mapping[str, tuple[Merge, Column]],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Deduplicate rows and add aggregates over all preceding rows with the same key.

    The aggregates are null for a key's first row. Rows are shuffled once, unless a row has so many
    duplicates that they must be removed in a separate step first.

    :param order_by: non-null integer columns that uniquely order a key's distinct rows. A single column
        may have ties; tied rows share a slice and are excluded from each other's window frame.
    :param aggs: maps each output column name to a pair of ``F.sum``, ``F.min`` or ``F.max`` and its input.
    """
    slicing = slice_hot_keys(df, keys, order_by, rows_per_slice)
    if slicing is None:
        window = _preceding_rows_window(keys, order_by)
        distinct_df = (df.repartition(*keys) if keys else df).distinct()
        return distinct_df.withColumns(
            {name: agg_fn(value).over(window) for name, (agg_fn, value) in aggs.items()}
        )

    sliced_df = slicing.label(df.distinct() if slicing.has_ties else df)
    carry_df = _aggregate_preceding_slices(
        sliced_df.filter(slicing.is_cut), keys, aggs
    ).withColumn(_CARRIED, F.lit(True))
    combined_df = (
        sliced_df.unionByName(carry_df, allowMissingColumns=True)
        .repartition(*keys, SLICE)
        .distinct()
    )
    # A carry-over row has null ordering columns, so it sorts first in its slice.
    window = _preceding_rows_window([*keys, SLICE], order_by)
    agg_exprs = {
        name: agg_fn(F.when(F.col(_CARRIED), F.col(name)).otherwise(value)).over(window)
        for name, (agg_fn, value) in aggs.items()
    }
    return (
        combined_df.withColumns(agg_exprs)
        .filter(F.isnull(_CARRIED))
        .drop(SLICE, _CARRIED)
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Deduplicate rows and add a ``previous`` struct with ``order_by`` and ``columns`` of the key's previous row."""
    row_struct = F.struct(*order_by, *columns)
    return with_preceding_aggregates(
        df, keys, order_by, {"previous": (F.max, row_struct)}, rows_per_slice
    )


def _bounded_sample(df: DataFrame, position: Column, fraction: float) -> list[Row]:
    """Return sorted sample positions, each with the number of sampled rows it represents in ``n_drawn``.

    Keeping one row from each of a fixed number of random buckets bounds the sample without a single-task stage.
    """
    n_buckets = max(
        _MIN_SAMPLE_BUCKETS,
        _SAMPLE_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession),
    )
    sample_df = df.sample(fraction, 0).select(
        position.alias("position"), F.rand(1).alias("draw")
    )
    buckets = sample_df.groupBy(F.floor(F.col("draw") * n_buckets).alias("seat"))
    positions_df = buckets.agg(
        F.min_by("position", "draw").alias("position"), F.count("*").alias("n_drawn")
    )
    return sorted(positions_df.drop("seat").collect())


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    frame = window.rangeBetween if len(order_by) == 1 else window.rowsBetween
    return frame(Window.unboundedPreceding, -1)


def _aggregate_preceding_slices(
    sliced_df: DataFrame, keys: Sequence[str], aggs: Mapping[str, tuple[Merge, Column]]
) -> DataFrame:
    """Return one row per slice with aggregates over all preceding slices of the same key."""
    needs_dedup = any(agg_fn not in (F.min, F.max) for agg_fn, _ in aggs.values())
    slices = (sliced_df.distinct() if needs_dedup else sliced_df).groupBy(SLICE, *keys)
    totals_df = slices.agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = _preceding_rows_window(keys, [SLICE])
    return totals_df.withColumns(
        {name: agg_fn(F.col(name)).over(window) for name, (agg_fn, _) in aggs.items()}
    )
