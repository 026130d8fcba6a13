"""Queries on message delivery: latency, late data and redeliveries."""

from pyspark.sql import DataFrame, SparkSession

from pipekit.analytics.delivery import audit_lateness, report_deliveries
from pipekit.jobs.sensors import WINDOW_SECONDS, drop_redeliveries
from pipekit.plans.tables import Workspace, read_table, table_path

_TOPICS = ("ride_points", "ride_messages", "sensor_messages", "text_messages")


def topic_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts, redeliveries and delivery latency per topic and minute."""
    topic_dfs = {name: read_table(spark, data_dir, name) for name in _TOPICS}
    topic_dfs["ride_points"] = topic_dfs["ride_points"].withColumnRenamed(
        "event_timestamp", "publish_time"
    )
    return report_deliveries(topic_dfs)


TOPIC_DELIVERY_REPORT_SQL = """
WITH deliveries(topic, message_id, published, arrived) AS (
    SELECT 'ride_points', message_id, event_timestamp, arrival_time FROM ride_points
    UNION ALL SELECT 'ride_messages', message_id, publish_time, arrival_time FROM ride_messages
    UNION ALL SELECT 'sensor_messages', message_id, publish_time, arrival_time FROM sensor_messages
    UNION ALL SELECT 'text_messages', message_id, publish_time, arrival_time FROM text_messages),
messages AS (
    SELECT *, (epoch_us(arrived) - epoch_us(published)) / 1e6 AS delay, count(*) AS copies
    FROM deliveries GROUP BY ALL)
SELECT topic, date_trunc('minute', published) AS minute_start, count(*) AS n_messages,
       sum(copies - 1)::BIGINT AS n_redelivered, count(*) FILTER (delay > 60) AS n_slow,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM messages GROUP BY ALL
"""


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late sensor messages and affected windows for each candidate watermark delay."""
    return audit_lateness(
        read_table(spark, data_dir, "sensor_messages"),
        WINDOW_SECONDS,
        [0, 10, 60, 600, 3_600],
    )


LATE_ROW_AUDIT_SQL = """
WITH messages AS (
    SELECT time_bucket(INTERVAL 10 SECOND, publish_time) + INTERVAL 10 SECOND AS window_end,
           max(publish_time) OVER (ORDER BY arrival_time
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                   EXCLUDE GROUP) AS progress
    FROM (SELECT DISTINCT message_id, publish_time, arrival_time FROM sensor_messages))
SELECT delay_seconds, count(window_end) AS n_messages,
       count(*) FILTER (progress >= window_end + to_seconds(delay_seconds)) AS n_late,
       count(DISTINCT window_end) FILTER (progress >= window_end + to_seconds(delay_seconds)) AS n_windows
FROM unnest([0, 10, 60, 600, 3600]) AS t(delay_seconds) LEFT JOIN messages ON true GROUP BY ALL
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sensor topic so that each message appears exactly once."""
    workspace = Workspace(spark, "unique")
    with workspace.run_to_end() as run:
        drop_redeliveries(
            run, table_path(data_dir, "sensor_messages"), workspace.path("topic")
        )
    return workspace.read("topic")


STREAM_DROP_REDELIVERIES_SQL = (
    "SELECT DISTINCT message_id, publish_time, csv_line FROM sensor_messages"
)
