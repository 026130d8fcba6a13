"""Batch queries on taxi rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics import fares, rides
from pipekit.functions.columns import prevent_inlining
from pipekit.functions.time import DEVICE_TIME_PATTERN, parse_zoned_time
from pipekit.jobs.sketches import estimate_rides, sketch_rides
from pipekit.operators.routing import union_labelled
from pipekit.operators.user_code import generate_rows
from pipekit.operators.windows import assign_windows
from pipekit.plans.tables import Workspace, read_raw_table, read_table, table_path

USABLE_POSITION_SQL = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"
DISCOUNT_SQL = "[1, 0.95, 0.9, 0.8, 0.7, 0.6, 0.5][passenger_count]::DOUBLE"
ZONED_TIME_SQL = r"""
CASE WHEN regexp_full_match(
         zoned, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
     THEN make_timestamp(epoch_us(try_cast(zoned AS TIMESTAMPTZ))) END
"""
RIDE_DOCUMENTS_SQL = """
SELECT message_id, publish_time, try_cast(try(decode(payload)) AS JSON) AS doc FROM ride_messages
"""
_RECORDS_OF_DOCUMENTS_SQL = """
SELECT message_id, publish_time, doc ->> 'ride_id' AS ride_id,
       try_cast(doc ->> 'point_idx' AS BIGINT) AS point_idx,
       try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude,
       try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude, doc ->> 'timestamp' AS point_time,
       try_cast(doc ->> 'meter_reading' AS DOUBLE) AS meter_reading,
       try_cast(doc ->> 'meter_increment' AS DOUBLE) AS meter_increment,
       doc ->> 'ride_status' AS ride_status,
       try_cast(doc ->> 'passenger_count' AS BIGINT) AS passenger_count
FROM documents
WHERE json_type(doc) = 'OBJECT'
  AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, ['ride_id', 'timestamp', 'ride_status']))
  AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(doc, ['point_idx', 'passenger_count']))
  AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                   json_type(doc, ['latitude', 'longitude', 'meter_reading', 'meter_increment']))
"""
RIDE_RECORDS_SQL = (
    f"WITH documents AS ({RIDE_DOCUMENTS_SQL}) {_RECORDS_OF_DOCUMENTS_SQL}"
)
LENIENT_RIDE_RECORDS_SQL = f"""
WITH documents AS (
    SELECT message_id, publish_time, try(decode(payload)) AS body,
           coalesce(try_cast(body AS JSON), try_cast(replace(body, '''', '"') AS JSON)) AS doc
    FROM ride_messages)
{_RECORDS_OF_DOCUMENTS_SQL}
"""


def union_ride_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ride points from both fleets' feeds, one typed and one raw JSON."""
    parsed_df = rides.ride_records(
        rides.validate_ride_messages(read_raw_table(spark, data_dir, "ride_messages"))
    )

    def select_common_columns(df: DataFrame, time_col: str) -> DataFrame:
        return df.select(
            "message_id",
            F.col(time_col).alias("message_time"),
            "ride_id",
            "ride_status",
            "meter_reading",
        )

    feeds = {
        "ride_points": select_common_columns(
            _read_ride_points(spark, data_dir), "event_timestamp"
        ),
        "ride_messages": select_common_columns(parsed_df, "publish_time"),
    }
    return union_labelled(feeds, "feed")


UNION_RIDE_FEEDS_SQL = f"""
SELECT 'ride_points' AS feed, message_id, event_timestamp AS message_time, ride_id, ride_status,
       meter_reading
FROM ride_points
UNION ALL
SELECT 'ride_messages', message_id, publish_time, ride_id, ride_status, meter_reading
FROM ({RIDE_RECORDS_SQL})
"""


def ride_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw ride topic's fields and JSON types, with their message share and first and last seen times."""
    return rides.profile_payloads(read_raw_table(spark, data_dir, "ride_messages"))


RIDE_PAYLOAD_PROFILE_SQL = f"""
WITH objects AS (SELECT DISTINCT * FROM ({RIDE_DOCUMENTS_SQL}) WHERE json_type(doc) = 'OBJECT'),
fields AS (
    SELECT publish_time, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN regexp_full_match(field.value, '-?[0-9]+') THEN 'integer'
                WHEN field.type = 'DOUBLE' THEN 'float' ELSE lower(field.type) END AS json_type
    FROM objects, json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY message_id, field.key ORDER BY field.id DESC) = 1)
SELECT field_name, json_type, count(*) AS n_messages, count(*) / (SELECT count(*) FROM objects) AS share,
       min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM fields GROUP BY field_name, json_type
"""


def ride_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each point's device timestamp as event time and assign it to a 15-second tumbling window."""
    event_time = prevent_inlining(
        parse_zoned_time("point_time", DEVICE_TIME_PATTERN)
    ).alias("event_time")
    timestamped_df = read_raw_table(spark, data_dir, "ride_points").select(
        "message_id", event_time
    )
    return assign_windows(timestamped_df, "event_time", 15)


RIDE_EVENT_TIME_WINDOWS_SQL = f"""
SELECT message_id, {ZONED_TIME_SQL} AS event_time,
       time_bucket(INTERVAL 15 SECOND, event_time) AS window_start,
       window_start + INTERVAL 15 SECOND AS window_end
FROM (SELECT message_id, point_time AS zoned FROM ride_points)
"""


def ride_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ride's status changes with a one-hour inactivity gap."""
    return rides.sessionize_status_changes(_read_ride_points(spark, data_dir))


RIDE_SESSIONS_SQL = """
WITH changes AS (
    SELECT ride_id, event_timestamp AS t, lag(t) OVER (PARTITION BY ride_id ORDER BY t) AS earlier
    FROM ride_points WHERE ride_id IS NOT NULL AND ride_status IS DISTINCT FROM 'enroute'),
labelled AS (
    SELECT *, max(CASE WHEN earlier IS NULL OR t >= earlier + INTERVAL 1 HOUR THEN t END)
                  OVER (PARTITION BY ride_id ORDER BY t) AS session_start
    FROM changes)
SELECT ride_id, session_start, max(t) + INTERVAL 1 HOUR AS session_end, count(*) AS n_rows
FROM labelled GROUP BY ALL
"""


def ride_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ride with its pick-up time, drop-off time, duration and fare."""
    return rides.summarize_rides(_read_ride_points(spark, data_dir))


RIDE_SUMMARIES_SQL = """
SELECT ride_id, count(DISTINCT message_id) AS n_points,
       min(event_timestamp) FILTER (ride_status = 'pickup') AS pickup_time,
       max(event_timestamp) FILTER (ride_status = 'dropoff') AS dropoff_time,
       (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 1e6 AS duration_seconds,
       last(meter_reading ORDER BY event_timestamp, message_id) FILTER (ride_status = 'dropoff') AS fare
FROM ride_points WHERE ride_id IS NOT NULL GROUP BY ride_id
"""


def ride_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance each ride travelled along its reported positions."""
    return rides.compute_path_lengths(_read_ride_points(spark, data_dir))


RIDE_PATH_LENGTHS_SQL = f"""
WITH located AS (
    SELECT DISTINCT ride_id, event_timestamp, message_id, radians(latitude) AS y, radians(longitude) AS x
    FROM ride_points WHERE ride_id IS NOT NULL AND {USABLE_POSITION_SQL}),
legs AS (
    SELECT ride_id, coalesce(2 * 6371 * asin(sqrt(
               sin((y - lag(y) OVER w) / 2) ** 2
               + cos(y) * cos(lag(y) OVER w) * sin((x - lag(x) OVER w) / 2) ** 2)), 0) AS km
    FROM located WINDOW w AS (PARTITION BY ride_id ORDER BY event_timestamp, message_id))
SELECT ride_id, count(*) AS n_points, sum(km) AS path_km, max(km) AS longest_leg_km
FROM legs GROUP BY ride_id
"""


def ride_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with missing points, duplicate points or decreasing meter readings."""
    return rides.audit_feed(_read_ride_points(spark, data_dir))


RIDE_FEED_AUDIT_SQL = """
WITH messages AS (
    SELECT DISTINCT ride_id, point_idx, message_id, nullif(meter_reading, 'NaN') AS meter
    FROM ride_points WHERE ride_id IS NOT NULL AND point_idx IS NOT NULL),
steps AS (
    SELECT *, lag(meter IGNORE NULLS) OVER (PARTITION BY ride_id ORDER BY point_idx, message_id) AS earlier
    FROM messages)
SELECT ride_id,
       greatest(max(point_idx) + 1, 0) - count(DISTINCT point_idx) FILTER (point_idx >= 0)
           AS missing_points,
       count(*) - count(DISTINCT point_idx) AS resent_points,
       count(*) FILTER (meter < earlier) AS meter_drops
FROM steps GROUP BY ride_id HAVING missing_points + resent_points + meter_drops > 0
"""


def active_rides_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active rides at each minute boundary."""
    return rides.count_active_rides(
        _read_ride_points(spark, data_dir)
    ).withColumnRenamed("tick", "at_minute")


ACTIVE_RIDES_PER_MINUTE_SQL = """
WITH rides AS (
    SELECT min(event_timestamp) FILTER (ride_status = 'pickup') AS started,
           max(event_timestamp) FILTER (ride_status = 'dropoff') AS ended
    FROM ride_points WHERE ride_id IS NOT NULL GROUP BY ride_id)
SELECT at_minute, count(*) AS active_rides
FROM rides, unnest(range(date_trunc('minute', started), ended, INTERVAL 1 MINUTE)) AS t(at_minute)
WHERE at_minute >= started GROUP BY at_minute
"""


def approx_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides per hour, then merge the stored hourly sketches for an overall estimate."""
    sketches_path = Workspace(spark, "sketches").path("hours")
    hourly_df = sketch_rides(spark, table_path(data_dir, "ride_points"), sketches_path)
    return hourly_df.unionByName(
        estimate_rides(spark, sketches_path), allowMissingColumns=True
    )


def extreme_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest and 100 lowest fares."""
    return fares.rank_fares(_read_ride_points(spark, data_dir))


EXTREME_FARES_SQL = """
WITH fares AS (
    SELECT DISTINCT unnest(['largest', 'smallest']) AS side, message_id, ride_id, meter_reading
    FROM ride_points WHERE ride_status = 'dropoff' AND NOT isnan(meter_reading))
SELECT side,
       (row_number() OVER (PARTITION BY side
                           ORDER BY if(side = 'largest', -1, 1) * meter_reading, message_id))::INT AS place,
       message_id, ride_id, meter_reading
FROM fares QUALIFY place <= 100
"""


def discounted_revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly revenue before and after passenger discounts, in every currency with a USD exchange rate."""
    return fares.hourly_revenue(
        _read_ride_points(spark, data_dir),
        read_table(spark, data_dir, "exchange_rates"),
    )


DISCOUNTED_REVENUE_BY_CURRENCY_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS hour_start, to_currency, count(*) AS n_rides,
       sum(meter_reading * rate) AS gross, sum(meter_reading * {DISCOUNT_SQL} * rate) AS net
FROM (SELECT DISTINCT * FROM ride_points) JOIN exchange_rates ON currency = 'USD'
WHERE ride_status = 'dropoff' AND meter_reading IS NOT NULL AND passenger_count BETWEEN 1 AND 7
GROUP BY ALL
"""


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fares of all paid trips with a model trained on 90 percent of them."""
    return fares.predict_fares(_read_ride_points(spark, data_dir))


def user_row_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fare into one row per passenger, using a user-defined generator with extra arguments."""
    points_df = _read_ride_points(spark, data_dir).select(
        "message_id", "ride_status", "passenger_count", "meter_reading"
    )
    schema = "message_id bigint, passenger_no int, fare_share double"
    generator_kwargs = {"status": rides.DROPOFF, "max_passengers": 7}
    return generate_rows(
        points_df.filter(rides.has_status(rides.DROPOFF)),
        fares.split_fare,
        schema,
        generator_kwargs,
    )


USER_ROW_GENERATOR_SQL = """
SELECT message_id, unnest(generate_series(1, passenger_count))::INT AS passenger_no,
       meter_reading / passenger_count AS fare_share
FROM ride_points WHERE ride_status = 'dropoff' AND passenger_count BETWEEN 1 AND 7
"""


def _read_ride_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_points")
