"""Consecutive row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipekit.functions.columns import named
from pipekit.session import shuffle_partitions
from pipekit.sources.storage import generate_unique_name


def with_rank(
    df: DataFrame, group_col: str, key_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a zero-based rank within each non-null ``group_col`` group, ordered by the hash of ``key_cols``.

    The leading hash bits split each group into buckets, roughly one per shuffle partition. Each bucket is
    numbered independently and offset by the row count of the preceding buckets. The order is the same for
    any bucket count, so ranks do not depend on partitioning. Rows with the same key get consecutive ranks
    in arbitrary order.
    """
    bucket_col, size_col, offset_col = (
        generate_unique_name(label) for label in ("part", "size", "before")
    )
    key_hash = F.xxhash64(*key_cols)
    bucketed = df.withColumn(
        bucket_col,
        F.shiftright(key_hash, 64 - shuffle_partitions(df.sparkSession).bit_length()),
    )

    bucket_sizes = bucketed.groupBy(group_col, bucket_col).agg(
        F.count("*").alias(size_col)
    )
    cumulative_window = Window.partitionBy(group_col).orderBy(bucket_col)
    offsets = bucket_sizes.select(
        group_col,
        bucket_col,
        (F.sum(size_col).over(cumulative_window) - F.col(size_col)).alias(offset_col),
    )

    numbered = bucketed.withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy(group_col, bucket_col).orderBy(key_hash, *key_cols)
        ),
    )
    ranked = numbered.join(offsets, [group_col, bucket_col]).withColumn(
        rank_col, F.col(offset_col) + F.col(rank_col) - 1
    )
    return ranked.select(*map(named, numbered.drop(bucket_col).columns))
