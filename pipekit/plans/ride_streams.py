"""Queries that run a streaming ride job over an archived topic and return its output."""

from pyspark.sql import DataFrame, SparkSession

from pipekit.analytics.rides import pair_archived_rides
from pipekit.jobs import rides
from pipekit.jobs.sql import run_statement
from pipekit.plans.rides import DISCOUNT_SQL, LENIENT_RIDE_RECORDS_SQL, RIDE_RECORDS_SQL
from pipekit.plans.tables import Workspace, read_raw_table, table_path

PANED_RECORDS_SQL = f"""
WITH changes AS (
    SELECT *, row_number() OVER w AS place, lag(publish_time) OVER w AS earlier
    FROM ({RIDE_RECORDS_SQL}) WHERE ride_id IS NOT NULL AND ride_status IS DISTINCT FROM 'enroute'
    WINDOW w AS (PARTITION BY ride_id ORDER BY publish_time, message_id))
SELECT *, max(CASE WHEN earlier IS NULL OR publish_time >= earlier + INTERVAL 1 HOUR THEN place END)
              OVER (PARTITION BY ride_id ORDER BY place) AS first_place,
       (place - first_place) // 2 AS pane_index
FROM changes
"""


def ride_revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total fare and number of completed rides per minute."""
    workspace = Workspace(spark, "revenue")
    table = workspace.table("revenue")
    with workspace.run_to_end() as run:
        rides.store_ride_revenue(
            run, table_path(data_dir, "ride_points"), table, allowed_delay=None
        )
    return spark.table(table)


RIDE_REVENUE_PER_MINUTE_SQL = """
SELECT date_trunc('minute', event_timestamp) AS period_start, sum(meter_reading) AS total_cost,
       count(*) AS total_rides
FROM ride_points WHERE ride_status = 'dropoff' GROUP BY ALL
"""


def stream_meter_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's metered revenue per minute over ten-minute sliding windows."""
    workspace = Workspace(spark, "run_rate")
    with workspace.run_to_end() as run:
        rides.keep_run_rate(
            run, table_path(data_dir, "ride_points"), workspace.path("earnings")
        )
    return rides.read_run_rate(spark, workspace.path("earnings"))


STREAM_METER_RUN_RATE_SQL = """
SELECT date_trunc('minute', event_timestamp) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS n_points, sum(meter_increment) / 10 AS dollars_per_minute
FROM (SELECT DISTINCT message_id, event_timestamp, meter_increment FROM ride_points WHERE isfinite(meter_increment)),
     range(10) AS steps(back)
GROUP BY ALL
"""


def ride_discounted_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount each drop-off's fare by passenger count, using a stored lookup table."""
    workspace = Workspace(spark, "discounts")
    topic = table_path(data_dir, "ride_points")
    with workspace.run_to_end() as run:
        rides.price_discounted_rides(
            run, topic, workspace.table("discounts"), workspace.path("prices")
        )
    return workspace.read("prices")


RIDE_DISCOUNTED_FARES_SQL = f"""
SELECT ride_id, passenger_count, meter_reading, meter_reading * {DISCOUNT_SQL} AS meter_after_discount,
       {DISCOUNT_SQL} AS discount
FROM ride_points WHERE ride_status = 'dropoff' AND passenger_count BETWEEN 1 AND 7
"""


def stream_sql_discounted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounted revenue per minute with a stream-static join in a single SQL statement."""
    workspace = Workspace(spark, "statement")
    discounts_table = workspace.table("discounts")
    revenue_table = workspace.table("revenue")
    rides.load_discounts(spark, discounts_table)
    statement = f"""
        SELECT window.start AS period_start, count(*) AS total_rides,
               sum(meter_reading * discount) AS total_after_discount
        FROM ride_stream JOIN {discounts_table} ON passenger_count = passenger
        WHERE ride_status = 'dropoff'
        GROUP BY window(event_timestamp, '1 minute')
    """
    with workspace.run_to_end() as run:
        run_statement(
            run,
            statement,
            table_path(data_dir, "ride_points"),
            revenue_table,
            allowed_delay=None,
        )
    return spark.table(revenue_table)


STREAM_SQL_DISCOUNTED_REVENUE_SQL = f"""
SELECT date_trunc('minute', event_timestamp) AS period_start, count(*) AS total_rides,
       sum(meter_reading * {DISCOUNT_SQL}) AS total_after_discount
FROM ride_points WHERE ride_status = 'dropoff' AND passenger_count BETWEEN 1 AND 7 GROUP BY ALL
"""


def stream_fares_at_window_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fares to euros with a windowed stream-stream join of drop-offs and exchange rates."""
    workspace = Workspace(spark, "rates")
    points_path = table_path(data_dir, "ride_points")
    ticks_path = table_path(data_dir, "rate_ticks")
    with workspace.run_to_end() as run:
        rides.convert_fares_at_window_rate(
            run, points_path, ticks_path, workspace.path("fares"), allowed_delay=None
        )
    return workspace.read("fares")


STREAM_FARES_AT_WINDOW_RATE_SQL = """
SELECT message_id, make_timestamp(floor(epoch_seconds / 100)::BIGINT * 100000000) AS window_start,
       meter_reading, rate, meter_reading * rate AS fare_eur
FROM ride_points JOIN rate_ticks ON floor(epoch_us(event_timestamp) / 1e8) = floor(epoch_seconds / 100)
WHERE ride_status = 'dropoff' AND rate IS NOT NULL
"""


def stream_ride_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ride's latest position, status and meter reading, and return the resulting table."""
    workspace = Workspace(spark, "states")
    with workspace.run_to_end() as run:
        rides.keep_ride_states(
            run, table_path(data_dir, "ride_points"), workspace.path("states")
        )
    return rides.ride_state_table(spark, workspace.path("states")).read()


STREAM_RIDE_STATE_UPSERT_SQL = """
SELECT ride_id, message_id, event_timestamp, ride_status, latitude, longitude, meter_reading
FROM ride_points WHERE ride_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY event_timestamp DESC, message_id DESC) = 1
"""


def parse_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON stream into a typed table."""
    workspace = Workspace(spark, "records")
    table = workspace.table("rides")
    with workspace.run_to_end() as run:
        rides.store_ride_records(
            run, table_path(data_dir, "ride_messages"), table, workspace.path("dead")
        )
    return spark.table(table)


PARSE_RIDE_MESSAGES_SQL = RIDE_RECORDS_SQL


def stream_fares_in_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each drop-off fare in the raw stream to euros and Swiss francs."""
    workspace = Workspace(spark, "currencies")
    topic = table_path(data_dir, "ride_messages")
    with workspace.run_to_end() as run:
        rides.convert_fares_to_currencies(
            run, topic, workspace.path("fares"), workspace.path("dead")
        )
    return workspace.read("fares")


STREAM_FARES_IN_CURRENCIES_SQL = f"""
SELECT ride_id, meter_reading, meter_reading * 0.91 AS meter_reading_eur,
       meter_reading * 0.96 AS meter_reading_chf
FROM ({RIDE_RECORDS_SQL}) WHERE ride_status = 'dropoff'
"""


def ride_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the raw stream to a keyed topic and read back positions and passenger counts."""
    workspace = Workspace(spark, "relay")
    source = table_path(data_dir, "ride_messages")
    with workspace.run_to_end() as run:
        rides.relay_rides(
            run,
            source,
            workspace.path("topics"),
            "rides",
            workspace.path("positions"),
            workspace.path("dead"),
        )
    return workspace.read("positions")


RIDE_TOPIC_RELAY_SQL = (
    f"SELECT latitude, longitude, passenger_count FROM ({LENIENT_RIDE_RECORDS_SQL})"
)


def stream_ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each ride's pick-up with its drop-off."""
    return _run_ride_pairing(spark, data_dir).read("pairs")


STREAM_RIDE_PAIRS_SQL = f"""
SELECT ride_id, last(point_time ORDER BY place) FILTER (ride_status = 'pickup') AS pickup,
       last(point_time ORDER BY place) FILTER (ride_status = 'dropoff') AS dropoff
FROM ({PANED_RECORDS_SQL}) GROUP BY ride_id, first_place, pane_index HAVING count(*) = 2
"""


def ride_pairs_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ride pairs from the archive, producing the same result as the streaming job."""
    return pair_archived_rides(read_raw_table(spark, data_dir, "ride_messages"))


RIDE_PAIRS_BACKFILL_SQL = STREAM_RIDE_PAIRS_SQL


def incomplete_ride_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that were still unpaired when their session expired."""
    return (
        _run_ride_pairing(spark, data_dir)
        .read("leftovers")
        .select("message_id", "publish_time", "ride_id", "ride_status")
    )


INCOMPLETE_RIDE_PANES_SQL = f"""
SELECT message_id, publish_time, ride_id, ride_status FROM ({PANED_RECORDS_SQL})
QUALIFY count(*) OVER (PARTITION BY ride_id, first_place, pane_index) = 1
"""


def _run_ride_pairing(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark, "pairs")
    topic = table_path(data_dir, "ride_messages")
    with workspace.run_to_end() as run:
        rides.pair_rides(
            run,
            topic,
            workspace.path("pairs"),
            workspace.path("leftovers"),
            workspace.path("dead"),
        )
    return workspace
