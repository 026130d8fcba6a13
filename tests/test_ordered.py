import random

import pytest
from pyspark.sql import functions as F

from pipekit.operators.ordered import (
    SLICE,
    slice_hot_keys,
    with_preceding_aggregates,
    with_previous_row,
)
from tests.support import assert_rows

SCHEMA = "k string, t bigint, id bigint, v bigint"
_random = random.Random(2)
DISTINCT_ROWS = [
    (
        _random.choice(["hot"] * 5 + [None, None, "", f"rare {n}"]),
        _random.randint(-20, 20),
        n,
        _random.choice([None, n]),
    )
    for n in range(400)
]
ROWS = DISTINCT_ROWS + DISTINCT_ROWS[:50] + DISTINCT_ROWS[:1] * 100


def get_preceding_rows(row, sort_key):
    return sorted(
        (
            other
            for other in DISTINCT_ROWS
            if other[0] == row[0] and sort_key(other) < sort_key(row)
        ),
        key=sort_key,
    )


@pytest.mark.parametrize("rows_per_slice", [1, 30, 10**6])
def test_running_aggregates_match_brute_force(frame, rows_per_slice):
    aggregates = {"total": (F.sum, F.col("v")), "lowest": (F.min, F.col("v"))}
    expected = []
    for row in DISTINCT_ROWS:
        values = [
            other[3]
            for other in get_preceding_rows(row, lambda r: r[1:3])
            if other[3] is not None
        ]
        expected.append(
            (*row, sum(values) if values else None, min(values, default=None))
        )
    assert_rows(
        with_preceding_aggregates(
            frame(SCHEMA, ROWS), ["k"], ["t", "id"], aggregates, rows_per_slice
        ),
        expected,
    )


@pytest.mark.parametrize("rows_per_slice", [1, 10**6])
def test_preceding_aggregates_exclude_tied_rows(frame, rows_per_slice):
    counts_df = with_preceding_aggregates(
        frame(SCHEMA, ROWS), ["k"], ["t"], {"n": (F.sum, F.lit(1))}, rows_per_slice
    )
    assert_rows(
        counts_df,
        [
            (*row, len(get_preceding_rows(row, lambda r: r[1])) or None)
            for row in DISTINCT_ROWS
        ],
    )


def test_previous_row_is_found_across_slice_boundaries(frame):
    result_df = with_previous_row(
        frame(SCHEMA, ROWS), ["k"], ["t", "id"], ["v"], rows_per_slice=5
    )
    expected = [
        (row[2], *(get_preceding_rows(row, lambda r: r[1:3]) or [(None,) * 4])[-1][2:])
        for row in DISTINCT_ROWS
    ]
    assert_rows(result_df.select("id", "previous.id", "previous.v"), expected)


def test_preceding_aggregates_in_descending_order_without_partition_keys(spark):
    result_df = with_preceding_aggregates(
        spark.range(500), [], [F.bitwise_not("id")], {"n": (F.sum, F.col("id"))}, 10
    )
    assert_rows(result_df, [(n, sum(range(n + 1, 500)) or None) for n in range(500)])


def test_only_hot_key_is_split_into_small_slices(spark):
    df = spark.range(90_000).withColumn(
        "k", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    slicing = slice_hot_keys(df, ["k"], ["id"], rows_per_slice=100)
    slice_sizes = (
        slicing.label(df).filter(slicing.is_cut).groupBy("k", SLICE).count().collect()
    )
    assert {row.k for row in slice_sizes} == {-1}
    assert max(row["count"] for row in slice_sizes) < 90_000 / 8
