import random
from collections import Counter
from itertools import pairwise

import pytest

from pipekit.operators.graphs import connected_components, grid_components, pagerank
from tests.support import assert_rows


def compute_expected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_handles_long_chain_star_and_cycles(frame):
    chain = list(pairwise(random.Random(5).sample(range(100), 100)))
    edges = (
        chain
        + [(300, n) for n in range(200, 240)]
        + [(500, 500), (401, 400), (400, 401)]
    )
    labels = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(frame("a int, b int", [*edges, (None, 7)]))
    assert_rows(
        result_df, [(node, label) for node, label in labels.items() if node != label]
    )


@pytest.mark.parametrize("tile_side", [3, 64])
def test_grid_components_match_brute_force(frame, tile_side):
    rng = random.Random(6)
    cells = [(y, x) for y in range(-9, 9) for x in range(-9, 9) if rng.random() < 0.35]
    edges = [
        (a, b)
        for a in cells
        for b in cells
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1
    ]
    result_df = grid_components(
        frame("y int, x int", cells), "y", "x", tile_side
    ).select("y", "x", "component.*")
    assert_rows(
        result_df,
        [
            (*cell, *label)
            for cell, label in compute_expected_components(cells, edges).items()
        ],
    )


@pytest.mark.parametrize("n_steps", [0, 1, 20])
def test_pagerank_matches_brute_force(frame, n_steps):
    # Node 1 has a self-loop, node 4 has no incoming edges, and node -5 is dangling (no outgoing edges).
    edges = [(1, 1, 2), (1, 2, 1), (2, 3, 5), (3, 1, 1), (3, -5, 3), (4, 3, 1)]
    ranks = dict.fromkeys([1, 2, 3, 4, -5], 0.2)
    for _ in range(n_steps):
        contributions = Counter()
        for source, target, weight in edges:
            contributions[target] += (
                0.85
                * ranks[source]
                * weight
                / sum(e[2] for e in edges if e[0] == source)
            )
        ranks = {
            node: contributions[node] + (1 - contributions.total()) / 5
            for node in ranks
        }
    assert_rows(
        pagerank(
            frame("source long, target long, strength long", edges), n_steps, 0.85
        ),
        ranks.items(),
    )


def test_empty_graphs(frame):
    assert (
        pagerank(
            frame("source long, target long, strength long", []), 3, 0.85
        ).collect()
        == []
    )
    assert grid_components(frame("y int, x int", []), "y", "x").collect() == []
