"""Taxi ride message schemas and per-ride reports.

A ride is a series of points with a status of ``pickup``, ``enroute`` or ``dropoff``. Topics have
at-least-once delivery, so reports deduplicate redelivered messages unless noted otherwise.
Unconfigured meters all send the same ride id, so every report must tolerate skew on ``ride_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipekit.functions.geo import great_circle_km, is_valid_position
from pipekit.functions.records import json_field_types, json_record
from pipekit.functions.time import HOUR, MINUTE, epoch_micros, seconds_between
from pipekit.operators.ordered import with_preceding_aggregates, with_previous_row
from pipekit.operators.panes import PaneSpec, session_panes
from pipekit.operators.side_inputs import side_value
from pipekit.operators.validation import get_valid_records, validate_records
from pipekit.operators.windows import aggregate_sessions, count_open_intervals
from pipekit.session import shuffle_partitions
from pipekit.sources.schemas import parse_compact_schema
from pipekit.sources.storage import materialize

PICKUP = "pickup"
ENROUTE = "enroute"
DROPOFF = "dropoff"
SESSION_GAP_SECONDS = HOUR

# SQL view name and schema for a topic of typed points.
POINTS_VIEW = "ride_stream"
POINT_SCHEMA = (
    "message_id bigint, event_timestamp timestamp_ntz, ride_id string, point_idx bigint, "
    "latitude double, longitude double, point_time string, meter_reading double, "
    "meter_increment double, ride_status string, passenger_count bigint"
)
# Schema of a raw message's JSON payload.
RECORD_SCHEMA = parse_compact_schema(
    "ride_id:STRING,point_idx:INTEGER,latitude:FLOAT,longitude:FLOAT,timestamp:STRING,"
    "meter_reading:FLOAT,meter_increment:FLOAT,ride_status:STRING,passenger_count:INTEGER"
)

# A ride id is salted once its row count reaches this fraction of an average shuffle partition.
_MAX_PARTITION_FRACTION = 0.1
# Minimum support accepted by ``freqItems``, at which it returns at most 10,000 values.
_MIN_SUPPORT = 1e-4


def has_status(status: str) -> Column:
    """Check whether a point's status matches exactly, including case and whitespace."""
    return F.col("ride_status") == status


def is_status_change(status_col: str = "ride_status") -> Column:
    """Check whether the status is anything other than ``enroute``, including null or unknown values."""
    return ~F.col(status_col).eqNullSafe(ENROUTE)


def validate_ride_messages(
    messages: DataFrame, payload_col: str = "payload", single_quotes: bool = False
) -> DataFrame:
    """Parse and validate raw messages, retaining the payload only for rejected rows."""
    checked = validate_records(
        messages, json_record(payload_col, RECORD_SCHEMA, single_quotes), RECORD_SCHEMA
    )
    return checked.withColumn(
        payload_col, F.when(F.isnotnull("reason"), F.col(payload_col))
    )


def ride_records(checked: DataFrame) -> DataFrame:
    """Return valid messages as typed points, keeping the device timestamp as a string in ``point_time``."""
    return get_valid_records(checked, "message_id", "publish_time").withColumnRenamed(
        "timestamp", "point_time"
    )


def profile_payloads(messages: DataFrame) -> DataFrame:
    """Profile a raw topic's top-level JSON fields: count and first/last seen time per field name and type.

    ``share`` is relative to all messages containing a JSON object. Payloads are reduced to field names
    and types before any shuffle.
    """
    schemas = messages.select(
        "message_id", "publish_time", json_field_types("payload").alias("fields")
    ).distinct()
    time_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    occurrences = schemas.selectExpr(
        "fields", "publish_time AS first_seen", "publish_time AS last_seen"
    )
    schema_stats = materialize(
        occurrences.groupBy("fields").agg(F.count("*").alias("n"), *time_bounds)
    ).dropna()
    by_field = schema_stats.select(
        F.inline("fields"), "n", "first_seen", "last_seen"
    ).groupBy("field_name", "json_type")
    share = (F.col("n_messages") / side_value(schema_stats, F.sum("n"))).alias("share")
    field_stats = by_field.agg(F.sum("n").alias("n_messages"), *time_bounds)
    return field_stats.select(
        "field_name", "json_type", "n_messages", share, "first_seen", "last_seen"
    )


def extract_status_changes(checked: DataFrame) -> DataFrame:
    """Replace each validated message's ``record`` with the fields needed for panes, null for ``enroute`` points."""
    change = F.when(is_status_change("record.ride_status"), F.col("record"))
    fields = {
        "ride_id": change["ride_id"],
        "ride_status": change["ride_status"],
        "point_time": change["timestamp"],
    }
    return checked.withColumns(fields).drop("record")


def status_pane_rule(pane_size: int, gap_seconds: float) -> PaneSpec:
    """Build the pane spec for ``extract_status_changes`` output, keyed by ride and ordered by publish time."""
    columns = ["message_id", "publish_time", "ride_status", "point_time"]
    return PaneSpec(
        "ride_id", "publish_time", "message_id", columns, pane_size, gap_seconds
    )


def pair_archived_rides(
    messages: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pair pickups with drop-offs in archived raw messages, matching the streaming job's output."""
    spec = status_pane_rule(2, gap_seconds)
    changes = extract_status_changes(validate_ride_messages(messages)).filter(
        F.isnotnull(spec.key)
    )
    return pair_endpoints(
        session_panes(materialize(changes.select(spec.key, *spec.columns)), spec)
    )


def pair_endpoints(panes: DataFrame) -> DataFrame:
    """Return the ``point_time`` of the last ``pickup`` and last ``dropoff`` in each complete pane."""

    def get_last_point_time(status: str) -> Column:
        matching = F.filter("rows", lambda row: row["ride_status"] == status)
        return F.try_element_at(matching, F.lit(-1))["point_time"].alias(status)

    return panes.filter("complete").select(
        "ride_id", get_last_point_time(PICKUP), get_last_point_time(DROPOFF)
    )


def sessionize_status_changes(
    points: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each ride's status changes into sessions. ``n_rows`` includes redelivered duplicates."""
    changes = points.filter(F.isnotnull("ride_id") & is_status_change())
    return aggregate_sessions(
        changes, "event_timestamp", gap_seconds, ["ride_id"], {"n_rows": F.lit(1)}
    )


def summarize_rides(points: DataFrame) -> DataFrame:
    """Compute each ride's point count, first pickup, last drop-off, duration and final fare."""
    # Add zero to normalize -0.0 to 0.0.
    meter = (F.col("meter_reading") + 0).alias("meter_reading")
    columns = ["ride_id", "message_id", "event_timestamp", "ride_status", meter]
    messages = _deduplicate_by_ride(
        points.filter(F.isnotnull("ride_id")).select(*columns)
    )
    dropoff_sort_key = F.when(
        has_status(DROPOFF), F.struct("event_timestamp", "message_id")
    )
    pickup_time, dropoff_time = _ride_time_bounds()
    return messages.groupBy("ride_id").agg(
        F.count("*").alias("n_points"),
        pickup_time.alias("pickup_time"),
        dropoff_time.alias("dropoff_time"),
        seconds_between(pickup_time, dropoff_time).alias("duration_seconds"),
        F.max_by("meter_reading", dropoff_sort_key).alias("fare"),
    )


def count_active_rides(
    points: DataFrame, interval_seconds: float = MINUTE
) -> DataFrame:
    """Count ``active_rides`` (picked up but not yet dropped off) at each ``tick``, every ``interval_seconds``."""
    endpoints = points.filter(
        F.isnotnull("ride_id") & F.col("ride_status").isin(PICKUP, DROPOFF)
    )
    pickup_time, dropoff_time = _ride_time_bounds()
    rides = endpoints.groupBy("ride_id").agg(
        pickup_time.alias("start"), dropoff_time.alias("end")
    )
    return count_open_intervals(
        rides, "start", "end", interval_seconds
    ).withColumnRenamed("n_open", "active_rides")


def compute_path_lengths(points: DataFrame) -> DataFrame:
    """Compute each ride's total path length and longest leg, using only points with valid coordinates."""
    valid_points = points.filter(
        F.isnotnull("ride_id") & is_valid_position("latitude", "longitude")
    ).select(
        "ride_id",
        epoch_micros("event_timestamp").alias("at"),
        "message_id",
        "latitude",
        "longitude",
    )
    legs = with_previous_row(
        valid_points, ["ride_id"], ["at", "message_id"], ["latitude", "longitude"]
    )
    coordinates = map(
        F.col, ["previous.latitude", "previous.longitude", "latitude", "longitude"]
    )
    leg_km = F.coalesce(great_circle_km(*coordinates), F.lit(0.0))
    return (
        legs.select("ride_id", leg_km.alias("leg_km"))
        .groupBy("ride_id")
        .agg(
            F.count("*").alias("n_points"),
            F.sum("leg_km").alias("path_km"),
            F.max("leg_km").alias("longest_leg_km"),
        )
    )


def audit_feed(points: DataFrame) -> DataFrame:
    """Find rides with missing points, points resent under a new message id, or decreasing meter readings."""
    point_idx = F.col("point_idx")
    meter = F.col("meter")
    indexed_points = points.dropna(subset=["ride_id", "point_idx"]).select(
        "ride_id",
        "point_idx",
        "message_id",
        F.nanvl("meter_reading", F.lit(None)).alias("meter"),
    )
    order_cols = ["point_idx", "message_id"]
    lookback = {
        "last_index": (F.max, point_idx),
        "last_metered": (
            F.max,
            F.when(meter.isNotNull(), F.struct(*order_cols, "meter")),
        ),
    }
    is_resent = point_idx.eqNullSafe(F.col("last_index"))
    n_present = F.count_if(~is_resent & (point_idx >= 0))
    anomaly_counts = (
        with_preceding_aggregates(indexed_points, ["ride_id"], order_cols, lookback)
        .groupBy("ride_id")
        .agg(
            (F.greatest(F.max(point_idx), F.lit(-1)) - n_present + 1).alias(
                "missing_points"
            ),
            F.count_if(is_resent).alias("resent_points"),
            F.count_if(meter < F.col("last_metered.meter")).alias("meter_drops"),
        )
    )
    return anomaly_counts.filter(
        "missing_points > 0 OR resent_points > 0 OR meter_drops > 0"
    )


def _deduplicate_by_ride(points: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct``, but partition by ride so one task can aggregate a ride to a single row.

    Only skewed ride ids are salted by message. Detecting them requires an extra scan of ``ride_id``.
    """
    support = max(
        _MAX_PARTITION_FRACTION / shuffle_partitions(points.sparkSession), _MIN_SUPPORT
    )
    is_hot_key = F.col("ride_id").isin(
        points.freqItems(["ride_id"], support).first()[0]
    )
    salt = F.when(is_hot_key, F.hash("message_id", "event_timestamp"))
    ride_window = Window.partitionBy("ride_id", salt).orderBy(
        *points.drop("ride_id").columns
    )
    is_first_copy = F.row_number().over(ride_window) == F.rank().over(ride_window)
    # The long ride id accounts for much of each row, so sorting by it improves shuffle compression.
    points = points.sortWithinPartitions("ride_id")
    return (
        points.withColumn("is_first_copy", is_first_copy)
        .filter("is_first_copy")
        .drop("is_first_copy")
    )


def _ride_time_bounds() -> tuple[Column, Column]:
    event_time = F.col("event_timestamp")
    return F.min(F.when(has_status(PICKUP), event_time)), F.max(
        F.when(has_status(DROPOFF), event_time)
    )
