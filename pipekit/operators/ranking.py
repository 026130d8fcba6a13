"""Select the top N rows, per key or globally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, or globally if ``keys`` is empty, with a 1-based rank in ``place``.

    Tied rows get distinct ranks. Each task keeps only its local top ``n`` rows per key before the
    shuffle, so hot keys do not cause skew. Spark applies this optimization automatically for small ``n``.
    """
    if n < 1:
        raise ValueError(f"At least one place is needed, got {n}")
    if n >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_partition", F.spark_partition_id())
        df = _rank_and_limit(
            with_partition_id, [*keys, "_partition"], order_by, n
        ).drop("_partition", "place")
    return _rank_and_limit(df, keys, order_by, n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values of ``version_cols``."""
    return top_n(df, keys, [F.desc(name) for name in version_cols], 1).drop("place")


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
