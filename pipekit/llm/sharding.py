"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponentially distributed arrival time, with its weight as the rate,
from a hash of the row key and its own name. The row is routed to the child with the earliest arrival
(the straw buckets of Weil et al., *CRUSH*, 2006). A child is selected with probability proportional to its
weight, and its draw is independent of its siblings. Changing a subtree's weight therefore only moves rows
into or out of that subtree, never between two others.

A *spare* shard keeps its position in the tree but receives no rows. When a spare would have been selected,
its branch's arrival is delayed until that of the first active shard. The exponential distribution is
memoryless, so the other shards still receive rows in exact proportion to their weights, and activating a
spare only moves rows into that shard.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import bind
from pipekit.llm.ranks import with_rank
from pipekit.sources.tables import create_literal_df

_TREE_SCHEMA = "levels array<array<array<struct<seed: bigint, weight: double, delay: int, place: int>>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Mark it as a spare if it is not provisioned yet, or to drain it."""

    number: int
    weight: float = 1.0
    is_spare: bool = False

    @property
    def name(self) -> str:
        """The name used to derive the shard's hash seed."""
        return f"shard-{self.number}"

    @property
    def shards(self) -> list["Shard"]:
        """The leaves at or below this node."""
        return [self]


@dataclass(frozen=True)
class Branch:
    """A region or a rack.

    :param name: used to derive the hash seed, so renaming a branch reassigns its rows.
    :param fixed_weight: overrides the default weight, the sum of the child weights. By default, increasing a
        shard's weight moves rows into its whole region. With a fixed weight, rebalancing stays within the branch.
    """

    name: str
    children: Sequence["Branch | Shard"]
    fixed_weight: float | None = None

    @property
    def weight(self) -> float:
        """The branch's share of its parent's rows, relative to its siblings."""
        return (
            sum(child.weight for child in self.children)
            if self.fixed_weight is None
            else self.fixed_weight
        )

    @property
    def shards(self) -> list[Shard]:
        """The leaves below this node that have a non-zero weight."""
        return [
            shard for child in self.children if child.weight for shard in child.shards
        ]


def build_uniform_tree(
    n_shards: int, shards_per_rack: int, racks_per_region: int
) -> list[Branch]:
    """Build regions of equally weighted shards 0 to ``n_shards - 1``, padding the last region with spares.

    For any shard count, adding a shard only moves rows into the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    shards = (
        Shard(n, is_spare=n >= n_shards)
        for n in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    )
    racks = (
        Branch(f"rack-{n}", children)
        for n, children in enumerate(batched(shards, shards_per_rack))
    )
    return [
        Branch(f"region-{n}", children)
        for n, children in enumerate(batched(racks, racks_per_region))
    ]


def with_shard(
    df: DataFrame,
    regions: Sequence[Branch],
    key_col: str = "doc_id",
    name: str = "shard",
) -> DataFrame:
    """Add each row's shard number without a shuffle. Assignment depends only on ``key_col`` and the tree.

    Rows with the same key, including null, go to the same shard. For each row, arrival times are computed
    for the children along its path and for the children of branches that contain spares.
    """
    levels, delays = _flatten_tree_levels(Branch("", regions), key_col)
    tree = create_literal_df(df.sparkSession, [(levels,)], _TREE_SCHEMA).scalar()

    def traverse_tree(delays: Column) -> Column:
        def compute_arrival(child: Column) -> Column:
            arrival_time = (
                _exponential_draw(child["seed"], child["weight"], key_col)
                + delays[child["delay"]]
            )
            return F.struct(arrival_time.alias("time"), child["place"].alias("place"))

        return F.aggregate(
            name,
            F.lit(0),
            lambda node_idx, level: F.array_min(
                F.transform(level[node_idx], compute_arrival)
            )["place"],
        )

    # Subqueries are not allowed inside higher-order functions, so add the tree as a column first.
    return df.withColumn(name, tree).withColumn(
        name, bind(F.array(*delays), traverse_tree)
    )


def assign_shards(
    df: DataFrame, regions: Sequence[Branch], key_col: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, numbered consecutively from zero in pseudo-random order.

    Slots are unique within a shard. Rows with duplicate or null keys get adjacent slots.
    """
    return with_rank(with_shard(df, regions, key_col), "shard", [key_col], "slot")


def _flatten_tree_levels(root: Branch, key_col: str) -> tuple[list, list[Column]]:
    """Flatten the tree into ``(seed, weight, delay, place)`` child entries, grouped by level and parent branch.

    ``place`` is the child's index in the next level, or the shard number for a leaf. Also returns the list of
    delay expressions that ``delay`` indexes into, whose first element is zero.
    """
    if len({shard.number for shard in root.shards}) < len(
        root.shards
    ) or not _is_in_service(root):
        raise ValueError(
            "Each shard needs a number of its own, and one must be in service"
        )
    nodes, levels, delays = [("", root)], [], [F.lit(0.0)]
    while all(isinstance(node, Branch) for _, node in nodes):
        level, next_nodes = [[] for _ in nodes], []
        for entries, parent in zip(level, nodes):
            for path, child in _weighted_children(*parent):
                if _is_in_service(child):
                    has_spares = any(shard.is_spare for shard in child.shards)
                    child_idx = (
                        child.number if isinstance(child, Shard) else len(next_nodes)
                    )
                    entries.append(
                        (
                            _path_seed(path),
                            float(child.weight),
                            len(delays) if has_spares else 0,
                            child_idx,
                        )
                    )
                    delays += (
                        [_spare_shard_delay(path, child, key_col)] if has_spares else []
                    )
                    next_nodes.append((path, child))
        nodes = next_nodes
        levels.append(level)
    if not all(isinstance(node, Shard) for _, node in nodes):
        raise ValueError("All shards must lie at the same depth")
    return levels, delays


def _spare_shard_delay(path: str, node: Branch | Shard, key_col: str) -> Column:
    """Return the delay between the earliest arrival of any shard under ``node`` and that of an active shard."""
    if not any(shard.is_spare for shard in node.shards):
        return F.lit(0.0)
    children = _weighted_children(path, node)
    arrivals = [
        _exponential_draw(
            F.lit(_path_seed(child_path)).cast("bigint"), F.lit(child.weight), key_col
        )
        for child_path, child in children
    ]
    active_arrivals = (
        arrival + _spare_shard_delay(child_path, child, key_col)
        for arrival, (child_path, child) in zip(arrivals, children)
        if _is_in_service(child)
    )
    return F.array_min(F.array(*active_arrivals)) - F.array_min(F.array(*arrivals))


def _exponential_draw(seed: Column, weight: Column, key_col: str) -> Column:
    return (
        -F.log((F.shiftrightunsigned(F.xxhash64(seed, key_col), 11) + 1) / float(2**53))
        / weight
    )


def _path_seed(path: str) -> int:
    return xxhash.xxh64_intdigest(path.encode()) >> 1


def _is_in_service(node: Branch | Shard) -> bool:
    return not all(shard.is_spare for shard in node.shards)


def _weighted_children(path: str, branch: Branch) -> list[tuple[str, Branch | Shard]]:
    """Return a ``(path, child)`` pair for each child with a non-zero weight."""
    if len({child.name for child in branch.children}) < len(branch.children):
        raise ValueError(f"The children of {branch.name!r} must have different names")
    if not all(0 <= child.weight < math.inf for child in branch.children):
        raise ValueError(
            f"The weights below {branch.name!r} must be finite and not negative"
        )
    return [
        (f"{path}/{child.name}", child) for child in branch.children if child.weight
    ]
