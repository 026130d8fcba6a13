"""Batch and streaming queries on pressure readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics import machines
from pipekit.analytics.sensors import READING_FIELDS, parse_lines
from pipekit.functions.numbers import is_finite
from pipekit.jobs import sensors
from pipekit.plans.rides import ZONED_TIME_SQL
from pipekit.plans.tables import Workspace, read_raw_table, read_table, table_path
from pipekit.sources.schemas import parse_compact_schema
from pipekit.sources.tables import create_table, create_literal_df

SENSOR_LINES_SQL = r"""
SELECT message_id, publish_time, f[2] AS factory_code, f[3] AS machine_id, f[4] AS variable_name,
       trim(f[5])::DOUBLE AS data_value
FROM (SELECT *, CASE WHEN regexp_full_match(
                         string_split(csv_line, ',')[5],
                         ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
                     THEN string_split(csv_line, ',') END AS f
      FROM sensor_messages)
"""
READINGS_SQL = (
    f"SELECT DISTINCT * FROM ({SENSOR_LINES_SQL}) WHERE data_value IS NOT NULL"
)


def sensor_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job and return the mean of good readings per factory and ten-second window."""
    workspace = Workspace(spark, "monitoring")
    topic = table_path(data_dir, "sensor_messages")
    table = workspace.table("means")
    create_table(spark, table, parse_compact_schema(sensors.MEANS_SCHEMA))
    with workspace.run_to_end() as run:
        sensors.monitor_sensors(
            run, topic, workspace.path("errors"), table, allowed_delay=None
        )
    return spark.table(table).drop("timestamp")


SENSOR_MONITORING_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, publish_time) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end, factory_code, avg(data_value) AS mean
FROM ({SENSOR_LINES_SQL}) WHERE NOT data_value < 10 GROUP BY ALL
"""


def sensor_means_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each factory's stored ten-second means, recomputed to include late-arriving readings."""
    archive_path = table_path(data_dir, "sensor_messages")
    means_path = Workspace(spark, "repair").path("means")
    sensors.store_on_time_means(spark, archive_path, means_path)
    sensors.repair_means(spark, archive_path, means_path)
    return sensors.read_repaired_means(spark, means_path)


SENSOR_MEANS_LATE_REPAIR_SQL = f"""
SELECT window_start, factory_code, count(*) AS n_readings, avg(data_value) AS mean,
       avg(data_value) FILTER (NOT is_late) AS first_mean,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, publish_time) AS window_start,
             arrival_time >= window_start + INTERVAL 20 SECOND AS is_late
      FROM ({SENSOR_LINES_SQL}) JOIN (SELECT DISTINCT message_id, arrival_time FROM sensor_messages) USING (message_id))
WHERE NOT data_value < 10 GROUP BY ALL
"""


def sensor_history_own_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a history table with their event time and publish lag, and return it."""
    workspace = Workspace(spark, "history")
    table = workspace.table("history")
    with workspace.run_to_end() as run:
        sensors.store_sensor_history(
            run, table_path(data_dir, "sensor_messages"), table, workspace.path("dead")
        )
    return spark.table(table)


SENSOR_HISTORY_OWN_TIME_SQL = f"""
SELECT message_id, zoned AS source_time, factory_code, machine_id, variable_name, data_value,
       {ZONED_TIME_SQL} AS measured_at, epoch_us(publish_time) - epoch_us(measured_at) AS lag_micros
FROM ({SENSOR_LINES_SQL})
JOIN (SELECT DISTINCT message_id, split_part(csv_line, ',', 1) AS zoned FROM sensor_messages) USING (message_id)
WHERE data_value IS NOT NULL
"""


def sensor_error_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bad readings to the error topic and read them back."""
    workspace = Workspace(spark, "errors")
    with workspace.run_to_end() as run:
        sensors.publish_bad_readings(
            run, table_path(data_dir, "sensor_messages"), workspace.path("errors")
        )
    return parse_lines(workspace.read("errors")).select(*READING_FIELDS)


SENSOR_ERROR_TOPIC_SQL = f"""
SELECT factory_code, machine_id, variable_name, data_value FROM ({SENSOR_LINES_SQL}) WHERE data_value < 10
"""


def negative_pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised for negative readings in the stream."""
    workspace = Workspace(spark, "alerts")
    with workspace.run_to_end() as run:
        sensors.alert_on_negative_pressure(
            run, table_path(data_dir, "sensor_messages"), workspace.path("alerts")
        )
    return workspace.read("alerts")


def sensor_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final values of the message counters collected while routing the stream."""
    workspace = Workspace(spark, "counters")
    with workspace.run_to_end() as run:
        sensors.sort_readings(
            run, table_path(data_dir, "sensor_messages"), workspace.path("readings")
        )
    totals = [
        run.counters[f"{kind}-counter"]
        for kind in ("message", "rejected", "good", "bad", "negative")
    ]
    schema = "n_messages bigint, n_rejected bigint, n_good bigint, n_bad bigint, n_negative bigint"
    return create_literal_df(spark, [totals], schema)


SENSOR_COUNTERS_SQL = f"""
SELECT count(*) AS n_messages, count(*) FILTER (data_value IS NULL) AS n_rejected,
       count(*) FILTER (NOT data_value < 10) AS n_good, count(*) FILTER (data_value < 10) AS n_bad,
       count(*) FILTER (data_value < 0) AS n_negative
FROM ({SENSOR_LINES_SQL})
"""


def sensor_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route archived lines to the good, bad and rejected outputs and read each back with its route."""
    workspace = Workspace(spark, "quarantine")
    archive_path = table_path(data_dir, "sensor_messages")
    return sensors.sort_archive(spark, archive_path, workspace.path("readings")).select(
        "message_id", "route", *READING_FIELDS
    )


SENSOR_QUARANTINE_SPLIT_SQL = f"""
SELECT message_id,
       CASE WHEN data_value IS NULL THEN 'rejected' WHEN data_value < 10 THEN 'bad' ELSE 'good' END AS route,
       factory_code, machine_id, variable_name, data_value
FROM ({SENSOR_LINES_SQL})
"""


def publish_test_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one synthetic reading per archived message as a load test, then read the topic back."""
    workspace = Workspace(spark, "load_test")
    n_readings = read_table(spark, data_dir, "sensor_messages").count()
    sensors.publish_readings_in_bulk(
        spark, workspace.path("readings"), per_second=1_000, n_readings=n_readings
    )
    return parse_lines(workspace.read("readings")).select(
        F.col("message_id").alias("seq"), *READING_FIELDS
    )


def machine_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bad reading count and summary statistics of good readings per machine and hour."""
    return machines.hourly_health(read_raw_table(spark, data_dir, "sensor_messages"))


MACHINE_HEALTH_REPORT_SQL = f"""
SELECT factory_code, machine_id, date_trunc('hour', publish_time) AS hour_start, count(*) AS n_readings,
       count(*) - count(good) AS n_bad, avg(good) AS mean_good, stddev_samp(good) AS stddev_good,
       max(good) AS max_good
FROM (SELECT *, CASE WHEN data_value >= 10 THEN data_value END AS good
      FROM ({READINGS_SQL}) WHERE isfinite(data_value))
GROUP BY ALL
"""


def low_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bad readings per machine, with their length, minimum pressure and recovery time."""
    return machines.find_bad_reading_episodes(
        read_raw_table(spark, data_dir, "sensor_messages")
    )


LOW_PRESSURE_EPISODES_SQL = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (NOT data_value < 10) OVER w AS run, row_number() OVER w AS place,
           lead(publish_time) OVER w AS next_time
    FROM ({READINGS_SQL})
    WINDOW w AS (PARTITION BY factory_code, machine_id ORDER BY publish_time, message_id))
SELECT arg_min(message_id, place) AS first_message_id, factory_code, machine_id,
       min(publish_time) AS started_at, last(next_time ORDER BY place) AS recovered_at,
       count(*) AS n_readings, min(data_value) AS lowest_value
FROM runs WHERE data_value < 10 GROUP BY factory_code, machine_id, run
"""


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of an hour or more between each machine's consecutive readings."""
    return machines.find_reading_gaps(
        read_raw_table(spark, data_dir, "sensor_messages")
    )


SENSOR_SILENCES_SQL = f"""
SELECT factory_code, machine_id,
       lag(publish_time) OVER (PARTITION BY factory_code, machine_id ORDER BY publish_time) AS silent_from,
       publish_time AS silent_until
FROM ({READINGS_SQL}) QUALIFY silent_until >= silent_from + INTERVAL 1 HOUR
"""


def pressure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each machine's good readings."""
    return machines.fit_drift(read_raw_table(spark, data_dir, "sensor_messages"))


PRESSURE_DRIFT_SQL = f"""
SELECT factory_code, machine_id, count(*) AS n_readings, regr_slope(data_value, hours) AS bar_per_hour,
       regr_intercept(data_value, hours) AS latest_level
FROM (SELECT *, (epoch_us(publish_time) - max(epoch_us(publish_time))
                     OVER (PARTITION BY factory_code, machine_id)) / 3.6e9 AS hours
      FROM ({READINGS_SQL}) WHERE isfinite(data_value) AND data_value >= 10)
GROUP BY ALL HAVING min(hours) <= -1
"""


def approx_pressure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factory's 5th, 50th and 95th pressure percentiles, with at most 0.1 percent rank error."""
    finite_df = parse_lines(read_raw_table(spark, data_dir, "sensor_messages")).filter(
        is_finite("data_value")
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx("data_value", list(quantiles.values()), 1_000)
    percentile_cols = (
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    )
    return finite_df.groupBy("factory_code").agg(
        F.count("*").alias("n_readings"), *percentile_cols
    )


def low_pressure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each reading from 03:00 on is bad, using a model trained on earlier readings."""
    messages_df = read_raw_table(spark, data_dir, "sensor_messages")
    return machines.forecast_low_pressure(
        messages_df, train_until=datetime(2025, 6, 14, 3)
    )
