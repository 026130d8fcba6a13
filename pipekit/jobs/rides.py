"""Streaming jobs for taxi rides. Each resumes from its checkpoint without losing or duplicating output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.fares import DISCOUNTS, convert_to_currencies
from pipekit.analytics.payments import RATE_WINDOW_SECONDS, TICK_SCHEMA
from pipekit.analytics.rides import (
    DROPOFF,
    POINT_SCHEMA,
    POINTS_VIEW,
    SESSION_GAP_SECONDS,
    validate_ride_messages,
    has_status,
    pair_endpoints,
    ride_records,
    extract_status_changes,
    status_pane_rule,
)
from pipekit.functions.numbers import is_finite
from pipekit.functions.time import MINUTE, from_epoch_seconds, seconds_between
from pipekit.operators.joins import lookup_join
from pipekit.operators.ranking import latest_per_key
from pipekit.operators.routing import union_labelled
from pipekit.operators.validation import get_valid_records, rejected
from pipekit.operators.windows import sliding_sums
from pipekit.sources.schemas import parse_compact_schema
from pipekit.sources.tables import TableAppender, create_table, create_literal_df
from pipekit.sources.topics import (
    KEYED_MESSAGE_SCHEMA,
    MESSAGE_SCHEMA,
    build_topic_address,
)
from pipekit.sources.upserts import UpsertTable
from pipekit.streaming.panes import start_panes
from pipekit.streaming.run import Batch, Sink, StreamRun
from pipekit.streaming.settings import NO_EMPTY_BATCHES_CONF, get_small_state_conf
from pipekit.streaming.sinks import (
    fan_out,
    to_folder,
    to_table,
    to_topic,
    to_upsert_table,
)
from pipekit.streaming.windows import (
    ALLOWED_DELAY_SECONDS,
    deduplicate_messages,
    join_in_windows,
    aggregate_by_window,
)

REVENUE_SCHEMA = "period_start:TIMESTAMP,total_cost:FLOAT,total_rides:INTEGER"
DISCOUNT_SCHEMA = "passenger:INTEGER,discount:FLOAT"
# Default exchange rates, in units of each currency per dollar.
DOLLAR_RATES = (("EUR", 0.91), ("CHF", 0.96))

_RIDE_STATE_SCHEMA = (
    "ride_id string, message_id bigint, event_timestamp timestamp_ntz, ride_status string, "
    "latitude double, longitude double, meter_reading double"
)


def store_ride_revenue(
    run: StreamRun,
    subscription: str,
    table: str,
    window_seconds: float = MINUTE,
    allowed_delay: float | None = ALLOWED_DELAY_SECONDS,
) -> None:
    """Append the total fares and drop-off count per window to a table, creating it if needed."""
    create_table(run.spark, table, parse_compact_schema(REVENUE_SCHEMA))
    aggregations = {"total_cost": F.sum("meter_reading"), "total_rides": F.count("*")}
    dropoffs = _read_dropoffs(run, subscription)
    window_totals = aggregate_by_window(
        run,
        dropoffs,
        "event_timestamp",
        window_seconds,
        [],
        aggregations,
        allowed_delay,
    )
    revenue = window_totals.withColumnRenamed("window_start", "period_start")
    run.start(
        "revenue",
        revenue,
        to_table(run.spark, table),
        settings=get_small_state_conf(run.spark),
    )


def count_points_per_window(
    run: StreamRun,
    subscription: str,
    output: str,
    window_seconds: float = MINUTE,
    allowed_delay: float | None = ALLOWED_DELAY_SECONDS,
) -> None:
    """Count points per window on an out-of-order stream, writing each window once it has closed.

    Emitted windows are never updated. Late rows are dropped and reported in the run's
    ``late-rows-dropped`` counter.
    """
    points = run.read_topic(subscription, POINT_SCHEMA)
    aggregations = {"n_points": F.count("*")}
    counts = aggregate_by_window(
        run, points, "event_timestamp", window_seconds, [], aggregations, allowed_delay
    )
    run.store("counts", counts, output, settings=get_small_state_conf(run.spark))


def keep_run_rate(
    run: StreamRun,
    subscription: str,
    table_folder: str,
    window_seconds: float = 10.0 * MINUTE,
    step_seconds: float = MINUTE,
    allowed_delay: float | None = None,
) -> None:
    """Incrementally upsert meter earnings per sliding window, without waiting for the window to close.

    Redelivered messages are deduplicated, and messages without a finite meter increment are dropped.

    :param step_seconds: slide interval. It must evenly divide the window duration.
    :param allowed_delay: watermark delay that bounds the deduplication state. By default all message IDs
        are retained and no point is dropped as late.
    """
    points = run.read_topic(subscription, POINT_SCHEMA).filter(
        is_finite("meter_increment")
    )
    increments = points.select("message_id", "event_timestamp", "meter_increment")
    sum_columns = {"n_points": F.lit(1), "dollars": F.col("meter_increment")}
    upsert_sink = to_upsert_table(_earnings_table(run.spark, table_folder))

    def upsert_earnings(batch: Batch) -> None:
        upsert_sink(
            batch.with_rows(
                sliding_sums(
                    batch.rows,
                    "event_timestamp",
                    window_seconds,
                    step_seconds,
                    [],
                    sum_columns,
                )
            )
        )

    deduplicated_df = deduplicate_messages(
        increments, "message_id", "event_timestamp", allowed_delay
    )
    run.start(
        "earnings", deduplicated_df, upsert_earnings, settings=NO_EMPTY_BATCHES_CONF
    )


def read_run_rate(spark: SparkSession, table_folder: str) -> DataFrame:
    """Return each window's point count and dollars per minute from the table maintained by ``keep_run_rate``."""
    rate = F.col("dollars") / (seconds_between("window_start", "window_end") / MINUTE)
    return (
        _earnings_table(spark, table_folder)
        .read()
        .withColumn("dollars_per_minute", rate)
        .drop("dollars")
    )


def load_discounts(spark: SparkSession, discount_table: str) -> None:
    """Seed a missing or empty table with the default discounts. A populated table is left unchanged."""
    schema = parse_compact_schema(DISCOUNT_SCHEMA)
    create_table(spark, discount_table, schema)
    if spark.table(discount_table).isEmpty():
        default_discounts = create_literal_df(
            spark, DISCOUNTS.items(), schema
        ).coalesce(1)
        TableAppender(spark, discount_table).append(
            default_discounts, "standard_discounts"
        )


def price_discounted_rides(
    run: StreamRun, subscription: str, discount_table: str, output: str
) -> None:
    """Multiply each fare by the discount for its passenger count, taken from a lookup table.

    A missing or empty table is seeded with the default discounts. Rides whose passenger count
    has no match in the table are dropped.
    """
    load_discounts(run.spark, discount_table)
    discounts = run.spark.table(discount_table).withColumnRenamed(
        "passenger", "passenger_count"
    )
    fares = _read_dropoffs(run, subscription).select(
        "ride_id", "passenger_count", "meter_reading"
    )
    discounted_fare = (F.col("meter_reading") * F.col("discount")).alias(
        "meter_after_discount"
    )
    priced_df = lookup_join(fares, discounts, ["passenger_count"]).select(
        *fares.columns, discounted_fare, "discount"
    )
    run.store("prices", priced_df, output)


def convert_fares_at_window_rate(
    run: StreamRun,
    subscription: str,
    rate_subscription: str,
    output: str,
    window_seconds: float = RATE_WINDOW_SECONDS,
    allowed_delay: float | None = ALLOWED_DELAY_SECONDS,
) -> None:
    """Convert each fare to euros at every rate published in its window, including rates that arrive after the fare."""
    fares = _read_dropoffs(run, subscription).select(
        "message_id", "event_timestamp", "meter_reading"
    )
    ticks = run.read_topic(rate_subscription, TICK_SCHEMA).filter(F.isnotnull("rate"))
    tick_time = from_epoch_seconds("epoch_seconds")
    joined_df = join_in_windows(
        fares, "event_timestamp", ticks, tick_time, window_seconds, allowed_delay
    )
    fare_eur = (F.col("meter_reading") * F.col("rate")).alias("fare_eur")
    converted_df = joined_df.select(
        "message_id", "window_start", "meter_reading", "rate", fare_eur
    )
    run.store("fares", converted_df, output, settings=NO_EMPTY_BATCHES_CONF)


def keep_ride_states(run: StreamRun, subscription: str, table_folder: str) -> None:
    """Upsert each ride's latest message into a table. Older or duplicate messages never overwrite it."""
    table = ride_state_table(run.spark, table_folder)
    points = run.read_topic(subscription, _RIDE_STATE_SCHEMA).filter(
        F.isnotnull("ride_id")
    )
    run.start("states", points, to_upsert_table(table))


def ride_state_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table maintained by ``keep_ride_states``."""
    order_by = ["event_timestamp", "message_id"]
    return UpsertTable(
        spark,
        folder,
        _RIDE_STATE_SCHEMA,
        lambda df: latest_per_key(df, ["ride_id"], order_by),
    )


def store_ride_records(
    run: StreamRun, subscription: str, table: str, dead_letters: str
) -> None:
    """Parse a raw JSON stream into a typed table, creating it if needed. Invalid payloads are dead-lettered."""
    validated_df = validate_ride_messages(
        run.read_raw_topic(subscription, MESSAGE_SCHEMA)
    )
    create_table(run.spark, table, ride_records(validated_df).schema)
    sink = fan_out(
        (ride_records, to_table(run.spark, table)),
        (rejected, to_folder(run.spark, dead_letters)),
    )
    run.start("records", validated_df, sink)


def convert_fares_to_currencies(
    run: StreamRun,
    subscription: str,
    output: str,
    dead_letters: str,
    rates: Sequence[tuple[str, float]] = DOLLAR_RATES,
) -> None:
    """Convert the fare of each drop-off in a raw JSON stream to every currency in ``rates``."""
    currency_columns = convert_to_currencies("meter_reading", rates)

    def select_fares(df: DataFrame) -> DataFrame:
        return (
            get_valid_records(df)
            .filter(has_status(DROPOFF))
            .select("ride_id", "meter_reading", *currency_columns)
        )

    validated_df = validate_ride_messages(
        run.read_raw_topic(subscription, MESSAGE_SCHEMA)
    )
    filtered_df = validated_df.filter(
        F.isnotnull("reason") | (F.col("record.ride_status") == DROPOFF)
    )
    sink = fan_out(
        (select_fares, to_folder(run.spark, output)),
        (rejected, to_folder(run.spark, dead_letters)),
    )
    run.start("fares", filtered_df, sink)


def pair_rides(
    run: StreamRun,
    subscription: str,
    pairs: str,
    leftovers: str,
    dead_letters: str,
    gap_seconds: float = SESSION_GAP_SECONDS,
    allowed_delay: float = ALLOWED_DELAY_SECONDS,
) -> None:
    """Pair each ride's pick-up with its drop-off as soon as both have arrived on a raw JSON stream.

    Records that are still unmatched when their session expires are written to ``leftovers``.
    """

    def select_unmatched(panes: DataFrame) -> DataFrame:
        return panes.filter("NOT complete").select("ride_id", F.inline("rows"))

    sink = fan_out(
        (pair_endpoints, to_folder(run.spark, pairs)),
        (select_unmatched, to_folder(run.spark, leftovers)),
    )
    _start_ride_panes(
        run, subscription, sink, dead_letters, 2, gap_seconds, allowed_delay
    )


def emit_ride_panes(
    run: StreamRun,
    subscription: str,
    output: str,
    dead_letters: str,
    pane_size: int = 2,
    gap_seconds: float = SESSION_GAP_SECONDS,
    allowed_delay: float = ALLOWED_DELAY_SECONDS,
) -> None:
    """Write every pane of each ride's status changes, with the emitting micro-batch's ID in ``fired_in``."""
    output_sink = to_folder(run.spark, output)

    def write_panes(batch: Batch) -> None:
        output_sink(
            batch.with_rows(
                batch.rows.withColumn("fired_in", F.lit(batch.number).cast("bigint"))
            )
        )

    _start_ride_panes(
        run,
        subscription,
        write_panes,
        dead_letters,
        pane_size,
        gap_seconds,
        allowed_delay,
    )


def relay_rides(
    run: StreamRun,
    subscription: str,
    topic_location: str,
    topic: str,
    output: str,
    dead_letters: str,
) -> None:
    """Forward a raw stream unchanged to a keyed topic, then consume that topic and write the ride positions."""
    messages = run.read_raw_topic(subscription, MESSAGE_SCHEMA)
    keyed_df = messages.select(
        "message_id",
        "publish_time",
        F.lit(b"").alias("key"),
        F.col("payload").alias("value"),
    )
    run.start(
        "relay",
        keyed_df,
        to_topic(run.spark, build_topic_address(topic_location, topic)),
    )
    run.catch_up()
    report_positions(run, topic_location, [topic], output, dead_letters)


def report_positions(
    run: StreamRun,
    topic_location: str,
    topics: Sequence[str],
    output: str,
    dead_letters: str,
) -> None:
    """Write the position and passenger count of every ride record in the given keyed topics.

    Single-quoted JSON is accepted because some producers serialize records that way.
    """

    def select_positions(df: DataFrame) -> DataFrame:
        return get_valid_records(df).select("latitude", "longitude", "passenger_count")

    streams = {
        name: run.read_topic(
            build_topic_address(topic_location, name), KEYED_MESSAGE_SCHEMA
        )
        for name in topics
    }
    validated_df = validate_ride_messages(
        union_labelled(streams, "topic"), "value", single_quotes=True
    )
    sink = fan_out(
        (select_positions, to_folder(run.spark, output)),
        (rejected, to_folder(run.spark, dead_letters)),
    )
    run.start("positions", validated_df, sink)


def _earnings_table(spark: SparkSession, folder: str) -> UpsertTable:
    def sum_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "window_end").agg(
            *(F.sum(c).alias(c) for c in ("n_points", "dollars"))
        )

    schema = "window_start timestamp_ntz, window_end timestamp_ntz, n_points bigint, dollars double"
    return UpsertTable(spark, folder, schema, sum_by_window)


def _read_dropoffs(run: StreamRun, subscription: str) -> DataFrame:
    run.read_topic(subscription, POINT_SCHEMA).createOrReplaceTempView(POINTS_VIEW)
    return run.spark.sql(
        f"SELECT * FROM {POINTS_VIEW} WHERE ride_status = ?", [DROPOFF]
    )


def _start_ride_panes(
    run: StreamRun,
    subscription: str,
    sink: Sink,
    dead_letters: str,
    pane_size: int,
    gap_seconds: float,
    allowed_delay: float,
) -> None:
    messages = run.read_raw_topic(subscription, MESSAGE_SCHEMA)
    dead_letter_sink = to_folder(run.spark, dead_letters)

    def write_dead_letters(batch: Batch) -> None:
        dead_letter_sink(
            batch.with_rows(
                rejected(batch.rows).select(
                    *messages.columns, "reason", "error_message"
                )
            )
        )

    status_changes = extract_status_changes(validate_ride_messages(messages))
    start_panes(
        run,
        "panes",
        status_changes,
        status_pane_rule(pane_size, gap_seconds),
        allowed_delay,
        sink,
        write_dead_letters,
    )
