import random

import pytest
from pyspark.sql import functions as F

from pipekit.operators import joins, side_inputs
from pipekit.session import session_settings
from tests.support import assert_rows, get_physical_plan

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_random = random.Random(1)
LEFT = [
    (_random.choice(["hot"] * 6 + ["a", "A", "", None, "left only"]), n % 7 or None)
    for n in range(120)
]
RIGHT = [
    (_random.choice(["hot", "hot", "a", "a", "a", "", None, "right only"]), n % 5)
    for n in range(40)
]


def nested_loop_join(how, null_safe):
    for key, left_value in LEFT:
        matches = [
            right_value
            for k, right_value in RIGHT
            if k == key and (null_safe or key is not None)
        ]
        yield from (
            (key, left_value, right_value)
            for right_value in matches or [None] * (how == "left")
        )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("join", "options"),
    [
        (joins.lookup_join, {}),
        (joins.lookup_join, {"max_broadcast_rows": 3}),
        (joins.skew_join, {"rows_per_task": 4}),
        (joins.salted_join, {"salts": 5}),
    ],
)
def test_every_join_strategy_matches_nested_loop_join(
    frame, join, options, how, null_safe
):
    left_df = frame("k string, l int", LEFT)
    right_df = frame("k string, r int", RIGHT)
    assert_rows(
        join(left_df, right_df, ["k"], how, null_safe, **options),
        nested_loop_join(how, null_safe),
    )


def test_skew_join_deduplicates_when_distinct_is_set(frame):
    left_df = frame("k string, l int", LEFT)
    right_df = frame("k string, r int", RIGHT)
    assert_rows(
        joins.skew_join(left_df, right_df, ["k"], rows_per_task=4, distinct=True),
        set(nested_loop_join("inner", False)),
    )


def test_lookup_join_broadcasts_only_within_size_limits(spark):
    df, lookup_df = spark.range(100), spark.range(50)
    wide_df = spark.range(20).withColumn("blob", F.repeat(F.lit("x"), 2**20))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.lookup_join(df, lookup_df, ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(df, lookup_df, ["id"], max_broadcast_rows=49)
        )
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(df, wide_df, ["id"])
        )


def test_skew_join_distributes_identical_hot_key_rows_across_partitions(spark):
    hot_key_df = spark.range(0, 40_000, 1, 40).select(
        F.lit(1).cast("bigint").alias("id")
    )
    right_df = spark.range(3)
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.skew_join(
            hot_key_df.union(spark.range(3)), right_df, ["id"], rows_per_task=2_000
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_003
    assert max(partition_sizes) < 24_000


def test_skew_join_splits_key_with_small_inputs_but_high_fanout(spark):
    left_df, right_df = (
        spark.range(900).select(F.lit(1).alias("k"), F.col("id").alias(name))
        for name in "lr"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.skew_join(left_df, right_df, ["k"], rows_per_task=1_000)
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 900 * 900 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("n_broadcast", [joins.BROADCAST_ROWS, 10])
def test_skew_join_splits_all_hot_keys_regardless_of_broadcast_limit(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", n_broadcast)
    left_df = spark.range(150 * 400).select((F.col("id") % 150).alias("k"), "id")
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.skew_join(
            left_df, spark.range(150).toDF("k"), ["k"], rows_per_task=50
        )
        partition_counts_df = joined_df.groupBy("k", F.spark_partition_id()).count()
        key_stats = (
            partition_counts_df.groupBy("k").agg(F.count("*"), F.sum("count")).collect()
        )
    assert len(key_stats) == 150 and all(
        n_partitions > 1 and n_rows == 400 for _, n_partitions, n_rows in key_stats
    )


@pytest.mark.parametrize("n_wanted", [0, 3, 1_000])
def test_restrict_to_filters_by_small_and_large_key_sets(spark, n_wanted):
    keys_df = spark.range(n_wanted).union(spark.range(n_wanted))
    assert_rows(
        joins.restrict_to(spark.range(2_000), keys_df, "id"), spark.range(n_wanted)
    )


def test_side_inputs_are_added_to_every_row_without_join(spark, frame):
    side_df = frame("n bigint", [(3,), (None,), (9,), (9,), (1,)])
    side_columns = [
        side_inputs.side_value(side_df, F.sum("n")),
        side_inputs.side_top(side_df, "n", 3),
    ]
    result_df = spark.range(2).select(
        *side_columns, F.size(side_inputs.side_list(side_df))
    )
    assert result_df.collect() == [(22, [9, 9, 3], 5)] * 2
    assert "Join" not in get_physical_plan(result_df)
    with pytest.raises(ValueError, match="too large"):
        side_inputs.side_list(spark.range(side_inputs.MAX_SIDE_LIST_ROWS + 1))


def test_window_lookup_uses_side_window_containing_main_window_max_timestamp(frame):
    df = frame("t bigint", [(-1,), (0,), (70,)])
    side_df = frame("t bigint, v int", [(-100, 1), (99, 2), (100, 3)])
    assert_rows(
        side_inputs.window_lookup(df, side_df, "v", "t", 60, 100).select("t", "v"),
        [(-1, 1), (0, 2), (70, 3)],
    )
