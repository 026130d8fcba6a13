from collections import Counter
from dataclasses import replace

import pytest

from pipekit.llm.sharding import (
    Branch,
    Shard,
    assign_shards,
    build_uniform_tree,
    with_shard,
)
from pipekit.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_physical_plan

N_ROWS = 24_000


def make_two_region_topology(first_rack: Branch) -> list[Branch]:
    return [
        Branch("east", [first_rack, Branch("b", [Shard(2), Shard(3)])]),
        Branch(
            "west",
            [
                Branch("a", [Shard(4), Shard(5, 4)]),
                Branch("b", [Shard(6), Shard(7, 0)]),
            ],
        ),
    ]


RACK = Branch("a", [Shard(0), Shard(1, 3)])


@pytest.fixture
def moves(spark):
    """Return a function that counts rows per (old shard, new shard) pair for two topologies."""

    def count_moves(old_tree, new_tree):
        assignments = with_shard(
            with_shard(spark.range(N_ROWS), old_tree, "id", "before"),
            new_tree,
            "id",
            "after",
        )
        assert "Exchange hash" not in get_physical_plan(assignments)
        return Counter(map(tuple, assignments.drop("id").collect()))

    return count_moves


def test_shard_sizes_are_proportional_to_weights(moves):
    shard_sizes = {
        before: n
        for (before, _), n in moves(
            make_two_region_topology(RACK), make_two_region_topology(RACK)
        ).items()
    }
    weights = {0: 1, 1: 3, 2: 1, 3: 1, 4: 1, 5: 4, 6: 1}
    assert shard_sizes == pytest.approx(
        {shard: N_ROWS * weight / 12 for shard, weight in weights.items()}, rel=0.08
    )


def test_increasing_shard_weight_moves_rows_only_into_its_branches(moves):
    reweighted_rack = replace(RACK, children=[Shard(0, 3), Shard(1, 3)])
    moved = {
        (a, b)
        for a, b in moves(
            make_two_region_topology(RACK), make_two_region_topology(reweighted_rack)
        )
        if a != b
    }
    cross_region_moves = {(a, b) for a in (4, 5, 6) for b in range(4)}
    assert moved == cross_region_moves | {(2, 0), (2, 1), (3, 0), (3, 1), (1, 0)}


def test_fixed_weight_limits_rebalancing_to_the_rack(moves):
    expanded_rack = Branch("a", [*RACK.children, Shard(8)], fixed_weight=RACK.weight)
    assert {
        (a, b)
        for a, b in moves(
            make_two_region_topology(RACK), make_two_region_topology(expanded_rack)
        )
        if a != b
    } == {(0, 8), (1, 8)}


@pytest.mark.parametrize("n_shards", [1, 11, 12, 15, 40])
def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(
    moves, n_shards
):
    counts = moves(
        build_uniform_tree(n_shards, 4, 2), build_uniform_tree(n_shards + 1, 4, 2)
    )
    shard_sizes = Counter()
    for (before, after), n_rows in counts.items():
        assert after in (before, n_shards)
        shard_sizes[after] += n_rows
    expected_size = N_ROWS / (n_shards + 1)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(n_shards + 1), expected_size), abs=4 * expected_size**0.5
    )


def test_draining_shard_redistributes_only_its_rows_by_weight(moves):
    drained = replace(RACK, children=[Shard(0), Shard(1, 3, is_spare=True)])
    moved = {
        (a, b): n
        for (a, b), n in moves(
            make_two_region_topology(RACK), make_two_region_topology(drained)
        ).items()
        if a != b
    }
    weights = {0: 1, 2: 1, 3: 1, 4: 1, 5: 4, 6: 1}
    assert moved == pytest.approx(
        {(1, shard): N_ROWS / 4 * weight / 9 for shard, weight in weights.items()},
        rel=0.15,
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(2_000).toDF("doc_id")
    tree = make_two_region_topology(RACK)
    assignments = assign_shards(df, tree).collect()
    shard_sizes = Counter(row.shard for row in assignments)
    assert {(row.shard, row.slot) for row in assignments} == {
        (shard, n) for shard in shard_sizes for n in range(shard_sizes[shard])
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_rows(assign_shards(df.repartition(3), tree), assignments)


def test_assigns_unique_slot_to_each_edge_case_row(spark):
    documents = with_edge_case_rows(
        corpus(spark, EDGE_CASE_TEXTS), 902, "One"
    ).withColumnRenamed("text", "slot")
    result = assign_shards(documents, make_two_region_topology(RACK))
    rows = result.collect()
    assert len({(row.shard, row.slot) for row in rows}) == len(EDGE_CASE_TEXTS) + 4
    assert len({(row.doc_id, row.shard) for row in rows}) == len(EDGE_CASE_TEXTS) + 1
    assert_conflicting_columns_preserved(result, rows)
    assert (
        assign_shards(corpus(spark, {}), make_two_region_topology(RACK)).collect() == []
    )


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [RACK, RACK],
        [RACK, replace(RACK, name="b")],
        [Branch("a", [Shard(0, -1), Shard(1, 2)])],
        [RACK, Shard(9)],
    ],
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        with_shard(spark.range(1), tree, "id")
