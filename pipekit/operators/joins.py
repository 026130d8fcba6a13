"""Equi-joins that handle data skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from pipekit.functions.columns import named
from pipekit.operators.routing import union_labelled
from pipekit.session import shuffle_partitions
from pipekit.sources.storage import materialize

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 * 2**20
ROWS_PER_TASK = 100_000
STREAM_SALTS = 64

# Emitting a matched pair is cheaper than shuffling and sorting a row by roughly this factor.
_PAIRS_PER_ROW = 10
_MOST_FILTER_KEYS = 200
_UNHASHED = (ArrayType, MapType, StructType, VariantType)


def is_broadcastable(side: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Check whether a side input is small enough to broadcast. Reads at most ``max_rows + 1`` rows."""
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    n_rows, n_bytes = (
        side.select(row_bytes.alias("n"))
        .limit(max_rows + 1)
        .agg(F.count("*"), F.sum("n"))
        .first()
    )
    return n_rows <= max_rows and (n_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join a large batch or streaming DataFrame to a lookup table that is expected to be small.

    The lookup table's size is checked first. If it is small enough, it is broadcast to avoid shuffling
    ``rows``; otherwise both sides are shuffled with salted keys. The result is the same either way.

    :param how: ``inner`` or ``left``.
    :param null_safe: whether null keys match each other.
    """
    if is_broadcastable(lookup, max_broadcast_rows):
        return _equi_join(rows, F.broadcast(lookup), keys, how, null_safe)
    join_fn = salted_join if rows.isStreaming else skew_join
    return join_fn(rows, lookup, keys, how, null_safe)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    distinct: bool = False,
) -> DataFrame:
    """Join two large many-to-many inputs, salting keys that are hot on either side.

    Rows are first counted per join key on both sides. A key is hot if it has more than ``rows_per_task``
    rows on one side, or would produce ten times that many pairs. Every hot key, however many there are,
    is salted across a grid of tasks scaled to its size. Each matching pair is emitted exactly once.

    :param distinct: deduplicate both inputs. Doing it here saves two shuffles when counting keys.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")
    # In an outer join, a left row replicated to an empty right salt bucket would be emitted as unmatched.
    grids = _plan_hot_key_grids(
        left, right, keys, rows_per_task, may_cut_right=how == "inner"
    )
    head = grids.limit(BROADCAST_ROWS + 1).toArrow()
    if distinct:
        left, right = left.distinct(), right.distinct()
    if not len(head):
        return _equi_join(left, right, keys, how, null_safe)
    grids = (
        F.broadcast(left.sparkSession.createDataFrame(head))
        if len(head) <= BROADCAST_ROWS
        else materialize(grids)
    )
    left, right = (
        side.join(grids, _key_hash(keys) == F.col("_hash"), "left")
        for side in (left, right)
    )
    left_salts, right_salts = (
        F.coalesce(name, F.lit(1)) for name in ("_left_ways", "_right_ways")
    )
    return _grid_join(
        left, right, keys, how, null_safe, left_salts, right_salts, grids.columns
    )


def salted_join(
    rows: DataFrame,
    sparse: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    salts: int = STREAM_SALTS,
) -> DataFrame:
    """Join by salting every key of ``rows`` and replicating ``sparse`` once per salt value.

    Intended for streams, whose hot keys cannot be sampled in advance.
    """
    return _grid_join(rows, sparse, keys, how, null_safe, F.lit(salts), F.lit(1))


def restrict_to(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer or string ``key`` appears in ``wanted``.

    A small key set uses an IN filter, which enables file skipping. A larger one uses a range filter and a semi-join.
    """
    keys_df = wanted.select(key).distinct()
    key_values = [row[0] for row in keys_df.limit(_MOST_FILTER_KEYS + 1).collect()]
    if len(key_values) <= _MOST_FILTER_KEYS:
        return rows.filter(named(key).isin(key_values))
    min_key, max_key = wanted.agg(F.min(named(key)), F.max(named(key))).first()
    return rows.filter(named(key).between(min_key, max_key)).join(keys_df, key, "semi")


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    left_salts: Column,
    right_salts: Column,
    temp_cols: Sequence[str] = (),
) -> DataFrame:
    """Split each key's rows into salt buckets on both sides and join every pair of buckets separately."""

    def add_salts(
        rows: DataFrame,
        salt_col: str,
        salts: Column,
        other_salt_col: str,
        other_salts: Column,
    ) -> DataFrame:
        # Include the partition ID, because hashing the values alone would give all duplicates the same salt.
        hash_cols = [
            named(f.name) for f in rows.schema if not isinstance(f.dataType, _UNHASHED)
        ]
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), salts).cast("int")
        exploded_salt = F.explode(F.sequence(F.lit(0), other_salts - 1))
        return (
            rows.withColumn(salt_col, salt)
            .withColumn(other_salt_col, exploded_salt)
            .drop(*temp_cols)
        )

    left = add_salts(left, "_left_part", left_salts, "_right_part", right_salts)
    right = add_salts(right, "_right_part", right_salts, "_left_part", left_salts)
    salt_cols = ["_left_part", "_right_part"]
    return _equi_join(left, right, [*keys, *salt_cols], how, null_safe).drop(*salt_cols)


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins are supported, got {how!r}")
    if null_safe:
        right_keys = {key: f"_right_{key}" for key in keys}
        conditions = [
            named(key).eqNullSafe(named(right_key))
            for key, right_key in right_keys.items()
        ]
        joined_df = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    else:
        joined_df = left.join(right, list(keys), how)
    return joined_df.select(
        *map(named, left.columns), *(named(c) for c in right.columns if c not in keys)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(named, keys))


def _plan_hot_key_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    may_cut_right: bool,
) -> DataFrame:
    """Return each hot key's hash and the number of salt buckets for each side.

    Buckets are about the same size on both sides, which minimizes row replication.
    """
    hash_dfs = {
        name: df.select(_key_hash(keys).alias("_hash"))
        for name, df in {"l": left, "r": right}.items()
    }
    count_exprs = (
        F.count_if(F.col("side") == name).cast("double").alias(name)
        for name in hash_dfs
    )
    counts_df = union_labelled(hash_dfs, "side").groupBy("_hash").agg(*count_exprs)
    n_left = F.col("l")
    n_right = F.col("r")
    n_partitions = shuffle_partitions(left.sparkSession)
    n_cells = F.least(
        n_left * n_right / (_PAIRS_PER_ROW * rows_per_task), F.lit(4 * n_partitions)
    )

    def n_salts(n_rows: Column, salts_for_pairs: Column) -> Column:
        salts_for_rows = F.least(n_rows / rows_per_task, F.lit(n_partitions))
        return F.greatest(
            F.ceil(salts_for_rows), F.ceil(F.least(salts_for_pairs, n_cells)), F.lit(1)
        ).cast("int")

    left_salts = n_salts(
        n_left,
        (
            F.sqrt(n_cells * n_left / F.greatest(n_right, F.lit(1)))
            if may_cut_right
            else n_cells
        ),
    )
    right_salts = n_salts(n_right, n_cells / left_salts) if may_cut_right else F.lit(1)
    hot_keys_df = counts_df.filter(
        (F.greatest(n_left, n_right) > rows_per_task) | (n_cells > 1)
    )
    return hot_keys_df.select(
        "_hash", left_salts.alias("_left_ways"), right_salts.alias("_right_ways")
    )
