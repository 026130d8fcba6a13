"""Approximate distinct ride counts over any period, computed from hourly sketches instead of raw points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.rides import POINT_SCHEMA
from pipekit.functions.time import HOUR, window_start
from pipekit.operators.sketches import distinct_sketches, merge_distinct_sketches

_SKETCH_SCHEMA = "hour_start timestamp_ntz, sketch binary, n_distinct bigint"


def sketch_rides(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Write a mergeable sketch of each hour's ride IDs and return the estimated ``n_rides`` per hour."""
    points = spark.read.schema(POINT_SCHEMA).parquet(archive)
    windowed_df = points.withColumn("hour_start", window_start("event_timestamp", HOUR))
    distinct_sketches(windowed_df, ["hour_start"], "ride_id").write.parquet(output)
    return _read_sketches(spark, output).select(
        "hour_start", F.col("n_distinct").alias("n_rides")
    )


def estimate_rides(
    spark: SparkSession, sketches: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Estimate ``n_rides`` over a period by merging stored sketches. A ride spanning several hours counts once.

    :param start: inclusive start hour in UTC, such as ``2025-06-13T18:00``. Defaults to the earliest hour.
    :param end: exclusive end hour. Defaults to no upper bound.
    """
    hourly_sketches = _read_sketches(spark, sketches)
    if start:
        hourly_sketches = hourly_sketches.filter(
            F.col("hour_start") >= F.lit(start).cast("timestamp_ntz")
        )
    if end:
        hourly_sketches = hourly_sketches.filter(
            F.col("hour_start") < F.lit(end).cast("timestamp_ntz")
        )
    return merge_distinct_sketches(hourly_sketches, []).select(
        F.col("n_distinct").alias("n_rides")
    )


def _read_sketches(spark: SparkSession, path_pattern: str) -> DataFrame:
    return spark.read.schema(_SKETCH_SCHEMA).parquet(path_pattern)
