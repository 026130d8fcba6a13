"""All rides in this file, and the damaged points among them, are made up for the tests."""

import math

from pyspark.sql import functions as F

from pipekit.analytics.rides import _deduplicate_by_ride, summarize_rides
from pipekit.session import session_settings
from tests.support import assert_rows, at

SCHEMA = "ride_id string, message_id bigint, event_timestamp timestamp_ntz, ride_status string, meter_reading double"
EIGHT_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "false",
}


def generate_ride_points(spark, n_rides, n_hot_key_points):
    """Generate rides of 20 points each, plus extra points that share a single ride ID (a hot key)."""
    return spark.range(20 * n_rides + n_hot_key_points).selectExpr(
        f"if(id < {20 * n_rides}, string(id % {n_rides}), 'unconfigured') AS ride_id",
        "xxhash64(id) AS message_id",
        "timestamp_ntz'2025-06-13' AS event_timestamp",
        "'enroute' AS ride_status",
        "double(id) AS meter_reading",
    )


def test_shuffle_writes_about_one_record_per_ride(spark):
    with session_settings(spark, EIGHT_PARTITIONS_CONF):
        summaries_df = summarize_rides(generate_ride_points(spark, 2_000, 0))
        assert [row.n_points for row in summaries_df.collect()] == [20] * 2_000
    node = summaries_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() < 1.5 * 2_000


def test_deduplication_balances_hot_key_across_partitions(spark):
    df = generate_ride_points(spark, 1_000, 10_000)
    with session_settings(spark, EIGHT_PARTITIONS_CONF):
        partition_counts = (
            _deduplicate_by_ride(df.union(df))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 30_000
    assert max(row["count"] for row in partition_counts) < 1.25 * 30_000 / 8


def test_removes_only_exact_duplicates_and_keeps_malformed_points(frame):
    points = [
        ("a", 1, at(0), "pickup", 0.0),
        ("a", 2, at(9), "dropoff", 5.0),
        ("a", 3, at(9), "dropoff", None),
        ("a", 4, at(20), "DROPOFF", math.nan),
        ("b", 5, at(1), "enroute", 1.0),
        ("b", 5, at(1), "enroute", 2.0),
        ("b", 5, at(1), None, 2.0),
        ("b", None, at(2), "enroute", None),
        ("b", None, None, "pickup", None),
        ("", 5, at(3), "dropoff", -0.0),
        (None, 6, at(4), "pickup", 1.0),
    ]
    summaries_df = summarize_rides(frame(SCHEMA, points * 3))
    expected = [
        ("a", 4, at(0), at(9), 9.0, None),
        ("b", 5, None, None, None, None),
        ("", 1, None, at(3), None, 0.0),
    ]
    assert_rows(summaries_df, expected)
    assert str(summaries_df.filter("ride_id = ''").first().fare) == "0.0"


def test_empty_input_returns_no_summaries(frame):
    assert summarize_rides(frame(SCHEMA, [])).collect() == []
