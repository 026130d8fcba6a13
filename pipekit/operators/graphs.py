"""Connected components and PageRank, implemented with joins and aggregations."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.numbers import floor_div
from pipekit.operators.joins import BROADCAST_ROWS
from pipekit.operators.side_inputs import side_value
from pipekit.sources.storage import truncate_lineage
from pipekit.sources.tables import create_literal_df

TILE_SIDE = 64

# Adjacency is symmetric, so checking four of each cell's eight neighbours finds every edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Reserved id (the minimum int64) that no real node may use.
_TELEPORT_NODE = -(2**63)
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, label each ``node`` with the smallest node in its ``component``.

    The smallest node itself is omitted from the output. Alternates the large-star and small-star steps
    of Kiveris et al., *Connected Components in MapReduce and Beyond* (2014), until every component is a
    star rooted at its smallest node. Even a long chain converges in a logarithmic number of iterations.
    """
    low = F.least("a", "b").alias("low")
    high = F.greatest("a", "b").alias("high")
    current_edges = truncate_lineage(
        edges.select(low, high).filter("low != high").distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = truncate_lineage(_small_star(_large_star(current_edges)))
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def grid_components(
    cells: DataFrame, row: str, column: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Label distinct grid cells with their connected ``component``, counting diagonal cells as adjacent.

    The label is the smallest cell in the component, as a struct of ``row`` and ``column``.

    Each tile of at most ``tile_side`` squared cells is first labelled within a single task. Only the
    edges that cross tile borders go through ``connected_components``.
    """

    def label_tile(tile: pa.Table) -> pa.Table:
        positions = list(zip(tile[row].to_pylist(), tile[column].to_pylist()))
        labels = _label_local_components(positions)
        label_type = pa.struct([(name, tile[name].type) for name in (row, column)])
        return tile.append_column(
            "node", pa.array([labels[p] for p in positions], label_type)
        )

    schema = cells.withColumn("node", F.struct(row, column)).schema.toNullable()
    tiles = cells.groupBy(floor_div(row, tile_side), floor_div(column, tile_side))
    labelled = truncate_lineage(tiles.applyInArrow(label_tile, schema))

    def is_on_border(name: str) -> Column:
        return F.pmod(F.col(name), F.lit(tile_side)).isin(0, tile_side - 1)

    border_cells = labelled.filter(is_on_border(row) | is_on_border(column))
    neighbour_coords = [
        F.struct(
            (F.col(row) + row_offset).alias(row),
            (F.col(column) + col_offset).alias(column),
        )
        for row_offset, col_offset in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidates = border_cells.select(
        F.col("node").alias("a"), F.inline(F.array(*neighbour_coords))
    )
    border_edges = candidates.join(
        border_cells.select(row, column, F.col("node").alias("b")), [row, column]
    )
    merged = labelled.join(connected_components(border_edges), "node", "left")
    return merged.select(
        *cells.columns, F.coalesce("component", "node").alias("component")
    )


def pagerank(edges: DataFrame, n_steps: int, damping: float) -> DataFrame:
    """Compute the PageRank ``weight`` of each ``node`` after ``n_steps`` iterations.

    ``edges`` are distinct pairs of integer ``source`` and ``target`` with a positive ``strength``.
    All nodes start with equal weight. In each iteration, a node distributes the fraction ``damping`` of
    its weight over its outgoing edges in proportion to their strength. Any remaining weight is
    distributed uniformly over all nodes.

    That uniform weight is held in a virtual teleport node, whose transitions are the average of all other
    nodes'. Each iteration is then a single join and sum, with no global total from the previous one.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, strength, target, NULL) AS (node, strength)"
    )
    nodes = truncate_lineage(
        endpoints.groupBy("node").agg(F.sum("strength").alias("outflow"))
    )
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("weight"))

    transitions = truncate_lineage(_build_transitions(edges, nodes, n_nodes, damping))
    join_condition = F.col("source") == F.col("node")
    ranks = create_literal_df(
        edges.sparkSession, [(_TELEPORT_NODE, 1.0)], "node bigint, weight double"
    )
    for steps_left in reversed(range(n_steps)):
        contributions = transitions.join(
            F.broadcast(ranks) if n_nodes < BROADCAST_ROWS else ranks, join_condition
        )
        ranks = contributions.groupBy(F.col("target").alias("node")).agg(
            F.expr("sum(share * weight) AS weight")
        )
        if steps_left % _STEPS_PER_CHECKPOINT == 0:
            ranks = truncate_lineage(ranks)
    teleport_weight = side_value(
        ranks.filter(F.col("node") == _TELEPORT_NODE), F.sum("weight")
    )
    return nodes.join(ranks, "node", "left").select(
        "node", (F.zeroifnull("weight") + teleport_weight / n_nodes).alias("weight")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Compute transition probabilities (``share``) from ``source`` to ``target``, including the teleport node."""
    probability = (damping * F.col("strength") / F.col("outflow")).alias("share")
    edge_transitions = edges.join(nodes, F.col("source") == F.col("node")).select(
        "source", "target", probability
    )
    to_teleport = nodes.select(
        "node",
        F.lit(_TELEPORT_NODE),
        F.when(F.isnull("outflow"), 1.0).otherwise(1 - damping),
    )
    node_transitions = edge_transitions.union(to_teleport)
    from_teleport = node_transitions.groupBy("target").agg(
        (F.sum("share") / n_nodes).alias("share")
    )
    return node_transitions.unionByName(
        from_teleport.withColumn("source", F.lit(_TELEPORT_NODE))
    )


def _label_local_components(
    positions: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], tuple[int, int]]:
    unvisited, labels = set(positions), {}
    for seed in sorted(unvisited):
        frontier = [seed]
        while frontier:
            row, column = position = frontier.pop()
            if position in unvisited:
                unvisited.remove(position)
                labels[position] = seed
                frontier += [
                    (row + row_offset, column + col_offset)
                    for row_offset in (-1, 0, 1)
                    for col_offset in (-1, 0, 1)
                ]
    return labels


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select(F.coalesce("smallest", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    neighbour_edges = (
        edges.join(min_neighbours, "high")
        .filter("low != smallest")
        .select("smallest", "low")
    )
    return (
        neighbour_edges.union(min_neighbours.select("smallest", "high"))
        .toDF("low", "high")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n_links")
    )
    return degrees.filter("is_high = 1 AND n_links > 1").isEmpty()
