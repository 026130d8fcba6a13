"""Track a stream's most frequent items (heavy hitters) with bounded state."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pipekit.operators.ranking import latest_per_key
from pipekit.operators.side_inputs import side_value
from pipekit.operators.sketches import FrequentItems, summarize_partitions
from pipekit.sources.upserts import UpsertTable
from pipekit.streaming.run import Batch, StreamRun
from pipekit.streaming.sinks import to_upsert_table

N_SHARDS = 64

_SUMMARY_SCHEMA = "items array<string>, counts array<bigint>, n_seen bigint"


def track_frequent_items(
    run: StreamRun, df: DataFrame, items_column: str, folder: str, max_error: float
) -> None:
    """Maintain frequency summaries in ``folder`` for the strings in the array column ``items_column``.

    Each task pre-aggregates its input before the shuffle, and items are hash-partitioned into shards.
    Counts are never overestimated, and are underestimated by less than ``max_error`` times the total item
    count. This error budget is split evenly between the tasks and the shards.
    """
    if not 0 < max_error < 1:
        raise ValueError(f"The error is a share between 0 and 1, got {max_error}")
    capacity = math.ceil(2 / max_error)

    def update_summary(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        summary = FrequentItems.of(*(state.getOption or ([], [], 0)))
        for chunk in chunks:
            is_total = chunk["item"].isna()
            item_counts = chunk[~is_total]
            n_seen = chunk["count"][is_total].sum()
            summary = summary.merge(
                FrequentItems.of(item_counts["item"], item_counts["count"], n_seen),
                capacity,
            )
        new_state = (*summary.counts.to_pydict().values(), summary.n_seen)
        state.update(new_state)
        yield pd.DataFrame(
            [(*key, *new_state)], columns=["shard", "items", "counts", "n_seen"]
        )

    partial_counts_df = summarize_partitions(df, items_column, capacity)
    shards = partial_counts_df.withColumn(
        "shard", F.pmod(F.xxhash64("item"), F.lit(N_SHARDS))
    ).groupBy("shard")
    updates_df = shards.applyInPandasWithState(
        update_summary,
        f"shard bigint, {_SUMMARY_SCHEMA}",
        _SUMMARY_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    upsert = to_upsert_table(_get_summary_table(run.spark, folder))

    def upsert_summaries(batch: Batch) -> None:
        upsert(
            batch.with_rows(
                batch.rows.withColumn("version", F.lit(batch.number).cast("bigint"))
            )
        )

    run.start("frequent", updates_df, upsert_summaries, mode="update")


def read_frequent_items(spark: SparkSession, folder: str, share: float) -> DataFrame:
    """Return ``item`` and estimated ``count`` where the estimate is at least ``share`` of the total count."""
    summaries_df = _get_summary_table(spark, folder).read()
    estimates_df = summaries_df.select(
        F.inline(F.arrays_zip("items", "counts")).alias("item", "count")
    )
    return estimates_df.where(
        F.col("count") >= share * side_value(summaries_df, F.sum("n_seen"))
    )


def _get_summary_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = f"shard bigint, {_SUMMARY_SCHEMA}, version bigint"
    return UpsertTable(
        spark, folder, schema, lambda df: latest_per_key(df, ["shard"], ["version"])
    )
