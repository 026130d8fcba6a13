import pytest
from pyspark.sql import functions as F

from pipekit.functions.numbers import is_multiple
from pipekit.operators import routing
from tests.support import get_physical_plan


def ids(df):
    return sorted(row.id for row in df.collect())


def test_every_branch_receives_all_rows(frame):
    df = frame("name string, sport string", [("a", None), ("a", None), ("", "golf")])
    outputs = routing.branch(df, {"names": ["name"], "sports": ["sport"]})
    assert {
        name: [row[0] for row in output.collect()] for name, output in outputs.items()
    } == {
        "names": ["a", "a", ""],
        "sports": [None, None, "golf"],
    }


def test_partitions_are_disjoint_and_complete(frame):
    df = frame("id bigint, n bigint", [(1, -3), (2, 0), (3, None), (4, 7)])
    outputs, null_index_df = routing.partition_by_index(df, F.pmod("n", F.lit(2)), 3)
    assert [ids(output) for output in outputs] == [[2], [1, 4], []]
    assert ids(null_index_df) == [3]


@pytest.mark.parametrize("output", [0, 1])
def test_out_of_range_index_fails_every_output(spark, output):
    with pytest.raises(Exception, match="Output index 2 is outside 0 to 1"):
        routing.partition_by_index(spark.range(3), F.col("id"), 2).outputs[
            output
        ].collect()


def test_train_test_split_depends_on_seed_but_not_partitioning(spark):
    test_df, train_df = routing.split_train_test(spark.range(10_000), ["id"], seed=1)
    assert sorted(ids(test_df) + ids(train_df)) == list(range(10_000))
    assert abs(train_df.count() - 9_000) < 150
    assert ids(
        routing.split_train_test(
            spark.range(10_000).repartition(7), ["id"], seed=1
        ).test
    ) == ids(test_df)
    assert ids(
        routing.split_train_test(spark.range(10_000), ["id"], seed=2).test
    ) != ids(test_df)
    assert "Exchange" not in get_physical_plan(train_df)


def test_rows_are_routed_to_every_matching_tag(spark, path):
    conditions = {
        "x": is_multiple("id", 2),
        "y": is_multiple("id", 3),
        "never": F.lit(None).cast("boolean"),
    }
    expected = {
        "main": list(range(-3, 7)),
        "x": [-2, 0, 2, 4, 6],
        "y": [-3, 0, 3, 6],
        "never": [],
    }
    df = spark.range(-3, 7)
    for outputs in (
        routing.tagged_outputs(df, conditions),
        routing.write_tagged(df, conditions, path("tags")),
    ):
        assert {tag: ids(output) for tag, output in outputs.items()} == expected


def test_union_all_matches_columns_by_name_and_keeps_duplicates(frame):
    union_df = routing.union_all(
        [frame("a int, b int", [(1, 2)]), frame("b int, a int", [(2, 1)])]
    )
    assert union_df.collect() == [(1, 2), (1, 2)]


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="reserved"):
        routing.tagged_outputs(spark.range(1), {"main": F.lit(True)})
    with pytest.raises(ValueError, match="between 0 and 1"):
        routing.split_train_test(spark.range(1), ["id"], 90)
