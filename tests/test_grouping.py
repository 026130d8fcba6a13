import random

import pytest
from pyspark.sql import functions as F

from pipekit.operators import grouping, ranking
from pipekit.session import session_settings
from tests.support import assert_rows, get_physical_plan


def test_cogroup_preserves_nulls_duplicates_and_unmatched_keys(frame):
    jobs_df = frame(
        "k string, job string",
        [("a", "é"), ("a", None), ("a", "z"), ("a", "z"), (None, "x"), ("j", "x")],
    )
    scores_df = frame(
        "k string, n int, m int",
        [("a", 2, 1), ("a", 1, None), (None, None, None), ("s", 5, 5)],
    )
    expected = [
        ("a", [None, "z", "z", "é"], [(1, None), (2, 1)]),
        ("j", ["x"], []),
        ("s", [], [(5, 5)]),
        (None, ["x"], [(None, None)]),
    ]
    assert_rows(
        grouping.cogroup({"jobs": jobs_df, "scores": scores_df}, ["k"]), expected
    )


def test_collect_sorted_lists_keeps_all_values_for_hot_key(spark):
    df = spark.range(50_000).select(
        F.lit("hot").alias("k"), (F.col("id") % 9 - 4).alias("v")
    )
    assert grouping.collect_sorted_lists(df, ["k"], "v", "all").first()[
        "all"
    ] == sorted(n % 9 - 4 for n in range(50_000))


def test_concat_texts_preserves_order_across_chunks(frame):
    lines = [
        ("f", position, f"line {position}" * (position % 3))
        for position in range(-5_000, 20_000, 7)
    ]
    shuffled = random.Random(0).sample(lines, len(lines)) + [
        ("blank", 1, ""),
        ("blank", 9_000, ""),
    ]
    result_df = grouping.concat_texts(
        frame("k string, n bigint, t string", shuffled), ["k"], "t", "n", ". "
    )
    assert_rows(
        result_df,
        [("f", len(lines), ". ".join(line[2] for line in lines)), ("blank", 2, ". ")],
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [(["b", "B", None, "b", "", "😀", "ﬁ"], (5, "|B|b|ﬁ|😀")), ([None], (0, ""))],
)
def test_concat_distinct_texts_sorts_by_code_point(frame, texts, expected):
    assert grouping.concat_distinct_texts(
        frame("t string", zip(texts)), [], "t", "|"
    ).collect() == [expected]


def test_concat_distinct_texts_range_partitions_before_merging(spark):
    df = spark.range(6_000).select((F.col("id") % 3_000).cast("string").alias("t"))
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        result_df = grouping.concat_distinct_texts(df, [], "t", "|")
        assert "rangepartitioning" in get_physical_plan(result_df)
        assert result_df.collect() == [
            (3_000, "|".join(sorted(map(str, range(3_000)))))
        ]
        assert (
            max(
                row.n_texts
                for row in grouping.concat_distinct_text_chunks(
                    df, [], "t", "|"
                ).collect()
            )
            < 1_000
        )


def test_top_n_assigns_distinct_ranks_to_ties(frame):
    df = frame("k string, v int", [("a", 5), ("a", 5), ("a", 1), (None, -1)])
    assert_rows(
        ranking.top_n(df, ["k"], [F.desc("v")], 2),
        [("a", 5, 1), ("a", 5, 2), (None, -1, 1)],
    )


@pytest.mark.parametrize("n", [2, 1_500])
def test_top_n_with_small_and_large_limits(spark, n):
    ranked_df = ranking.top_n(
        spark.range(9_000).withColumn("k", F.col("id") % 2), ["k"], ["id"], n
    )
    assert_rows(
        ranked_df, [(value, value % 2, value // 2 + 1) for value in range(2 * n)]
    )


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 2)
    assert "2, Partial" in get_physical_plan(
        ranking.top_n(df, ["k"], [F.desc("id")], 2)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        ranking.top_n(df, [], [F.desc("id")], 2)
    )
