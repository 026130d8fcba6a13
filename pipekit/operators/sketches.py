"""Mergeable sketches for approximate distinct counts and frequent items."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of about 0.8 percent.
HLL_REGISTER_BITS = 14

_COUNTS_SCHEMA = pa.schema([("item", pa.string()), ("count", pa.int64())])


def distinct_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the non-null values per key, with an ``n_distinct`` estimate."""
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    sketch = F.hll_sketch_agg(F.xxhash64(value_col), HLL_REGISTER_BITS)
    return _with_estimate(
        df.filter(F.isnotnull(value_col)).groupBy(*keys).agg(sketch.alias("sketch"))
    )


def merge_distinct_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll sketches up to coarser keys. A value present in multiple sketches is counted once."""
    return _with_estimate(
        sketches_df.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))
    )


class FrequentItems(NamedTuple):
    """A Misra-Gries summary of ``n_seen`` strings, stored as a table of ``item`` and ``count``.

    With capacity *k*, counts are never overestimated and are underestimated by at most
    ``n_seen / (k + 1)``, regardless of merge order (Agarwal et al., *Mergeable Summaries*, 2012).
    """

    counts: pa.Table
    n_seen: int

    @classmethod
    def of(
        cls, items: Iterable[str], counts: Iterable[int], n_seen: int
    ) -> "FrequentItems":
        """Build a summary from parallel sequences of items and counts. Duplicate items are allowed."""
        return cls(pa.table([items, counts], schema=_COUNTS_SCHEMA), int(n_seen))

    def merge(self, other: "FrequentItems", capacity: int) -> "FrequentItems":
        """Sum both summaries, then decrement all counts equally until at most ``capacity`` items remain."""
        grouped = pa.concat_tables([self.counts, other.counts]).group_by(
            "item", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > capacity:
            counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        return self.of(
            totals["item"].filter(counts > 0),
            counts[counts > 0],
            self.n_seen + other.n_seen,
        )


def summarize_partitions(df: DataFrame, items_col: str, capacity: int) -> DataFrame:
    """Reduce each partition's string arrays to at most ``capacity`` rows of ``item`` and ``count``.

    An additional row with a null item holds the partition's total number of non-null strings.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = FrequentItems.of([], [], 0)
        for batch in batches:
            items = pc.list_flatten(batch.column(0)).drop_null()
            summary = summary.merge(
                FrequentItems.of(*items.value_counts().flatten(), len(items)), capacity
            )
        yield from summary.counts.to_batches()
        yield pa.record_batch([[None], [summary.n_seen]], schema=_COUNTS_SCHEMA)

    return df.select(items_col).mapInArrow(
        summarize_partition, "item string, count bigint"
    )


def _with_estimate(sketches_df: DataFrame) -> DataFrame:
    return sketches_df.withColumn("n_distinct", F.hll_sketch_estimate("sketch"))
