"""Jobs that process pressure sensor readings, plus a load generator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.sensors import (
    BAD,
    GOOD,
    LOW_PRESSURE_THRESHOLD,
    MESSAGE_SCHEMA,
    REJECTED,
    to_messages,
    generate_test_readings,
    negative_alerts,
    filter_by_route,
    parse_lines,
    reading_counters,
    reading_history,
)
from pipekit.functions.numbers import floor_div
from pipekit.functions.time import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    from_instant,
    iso_text,
    plus_seconds,
    processing_time,
    window_start,
)
from pipekit.sources.storage import (
    repartition_single_file,
    staged,
    generate_unique_name,
)
from pipekit.sources.tables import create_table
from pipekit.sources.topics import publish
from pipekit.sources.upserts import UpsertTable
from pipekit.streaming.metrics import count_arrivals, with_batch_metrics
from pipekit.streaming.run import StreamRun
from pipekit.streaming.settings import NO_EMPTY_BATCHES_CONF
from pipekit.streaming.sinks import fan_out, to_folder, to_table, to_topic, unchanged
from pipekit.streaming.windows import (
    ALLOWED_DELAY_SECONDS,
    deduplicate_messages,
    aggregate_by_window,
)

WINDOW_SECONDS = 10
# Columns the monitoring job can populate. The target table may omit some of them.
MEANS_SCHEMA = "window_start:TIMESTAMP,window_end:TIMESTAMP,factory_code:STRING,mean:FLOAT,timestamp:STRING"

_ARCHIVE_SCHEMA = f"{MESSAGE_SCHEMA}, arrival_time timestamp_ntz"
_WINDOW_KEY_COLUMNS = ["window_start", "factory_code"]
_SUMS_TYPE = "struct<n: bigint, total: double>"


def monitor_sensors(
    run: StreamRun,
    subscription: str,
    error_topic: str,
    table: str,
    findings_folder: str | None = None,
    metrics_table: str | None = None,
    threshold: float = LOW_PRESSURE_THRESHOLD,
    window_seconds: float = WINDOW_SECONDS,
    allowed_delay: float | None = ALLOWED_DELAY_SECONDS,
    clock_column: str | None = None,
) -> None:
    """Append the mean of the good readings per factory and window to a table, and report the bad readings.

    Bad readings are published to ``error_topic`` and counted in the ``bad-counter`` metric.

    :param table: target table, which must exist. Its ``timestamp`` is the processing time as an ISO-8601 string.
    :param findings_folder: folder for unparsable lines (under ``rejected``) and negative-value
        alerts (under ``alerts``). Defaults to a folder inside the checkpoint.
    :param metrics_table: optional table that records the job's rates, backlog and freshness over time.
    :param clock_column: timestamp column of the topic that replaces processing time in those metrics during a replay.
    """
    spark = run.spark
    means_sink = to_table(spark, table)
    findings_folder = findings_folder or f"{run.checkpoint}/findings"

    good_readings = filter_by_route(
        parse_lines(run.read_raw_topic(subscription, MESSAGE_SCHEMA), threshold), GOOD
    )
    aggregations = {"mean": F.avg("data_value")}
    means = aggregate_by_window(
        run,
        good_readings,
        "publish_time",
        window_seconds,
        ["factory_code"],
        aggregations,
        allowed_delay,
    )
    run.start(
        "means", means.withColumn("timestamp", iso_text(processing_time())), means_sink
    )

    schema = (
        f"{MESSAGE_SCHEMA}, {clock_column} timestamp_ntz"
        if clock_column
        else MESSAGE_SCHEMA
    )
    parsed_df = parse_lines(run.read_raw_topic(subscription, schema), threshold)
    counters = reading_counters()
    # Good readings are only counted here, so null out their string columns to avoid caching them.
    string_columns = ("csv_line", "factory_code", "machine_id", "variable_name")
    findings = parsed_df.withColumns(
        {name: F.when(F.col("route") != GOOD, F.col(name)) for name in string_columns}
    )
    findings_sink = fan_out(
        (_error_messages, to_topic(spark, error_topic)),
        (negative_alerts, to_folder(spark, f"{findings_folder}/alerts")),
        (_rejected_lines, to_folder(spark, f"{findings_folder}/rejected")),
        (unchanged, run.counter_sink("findings", counters)),
    )
    if metrics_table:
        count_arrivals(run, subscription, MESSAGE_SCHEMA)
        current_time = F.col(clock_column) if clock_column else processing_time()
        findings_sink = with_batch_metrics(
            run,
            findings_sink,
            metrics_table,
            "bad-counter",
            counters["bad-counter"],
            current_time,
        )
    run.start("findings", findings.drop("source_time"), findings_sink)


def store_sensor_history(
    run: StreamRun, subscription: str, table: str, dead_letters: str
) -> None:
    """Append every reading with its source timestamp to a typed table, creating it if needed.

    Unparsable lines are dead-lettered.
    """
    parsed_df = parse_lines(
        run.read_raw_topic(subscription, MESSAGE_SCHEMA), own_time=True
    )
    create_table(run.spark, table, reading_history(parsed_df).schema)
    history_sink = to_table(run.spark, table)
    dead_letter_sink = to_folder(run.spark, dead_letters)
    run.start(
        "history",
        parsed_df,
        fan_out((reading_history, history_sink), (_rejected_lines, dead_letter_sink)),
    )


def store_on_time_means(
    spark: SparkSession,
    archive: str,
    table_folder: str,
    window_seconds: float = WINDOW_SECONDS,
    delay: float = 10.0,
) -> None:
    """Store the mean per factory and window of the good readings that arrived on time.

    :param delay: a reading is late if it arrived at least this many seconds after the end of its window.
    """
    _upsert_sums(spark, archive, table_folder, window_seconds, delay, "on_time")


def repair_means(
    spark: SparkSession,
    archive: str,
    table_folder: str,
    window_seconds: float = WINDOW_SECONDS,
    delay: float = 10.0,
) -> None:
    """Backfill the stored means with late readings from the archive. Only rows with new late readings are written.

    Each row stores its on-time and late sums separately, and a backfill overwrites the late sums. No
    reading is double-counted, even if the backfill is interrupted or rerun while the archive grows.
    """
    _upsert_sums(spark, archive, table_folder, window_seconds, delay, "late")


def read_repaired_means(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the stored means, each with its value before any backfill and whether it was kept, inserted or updated."""
    n_readings, total = (
        F.zeroifnull(f"on_time.{field}") + F.zeroifnull(f"late.{field}")
        for field in ("n", "total")
    )
    action = (
        F.when(F.isnull("late"), "kept")
        .when(F.isnull("on_time"), "inserted")
        .otherwise("updated")
    )
    return (
        _sums_table(spark, table_folder)
        .read()
        .select(
            *_WINDOW_KEY_COLUMNS,
            n_readings.alias("n_readings"),
            (total / n_readings).alias("mean"),
            F.expr("on_time.total / on_time.n AS first_mean"),
            action.alias("action"),
        )
    )


def publish_bad_readings(
    run: StreamRun,
    subscription: str,
    error_topic: str,
    threshold: float = LOW_PRESSURE_THRESHOLD,
) -> None:
    """Publish every bad reading as a CSV line that starts with the processing time."""
    parsed_df = parse_lines(run.read_raw_topic(subscription, MESSAGE_SCHEMA), threshold)
    run.start("errors", _error_messages(parsed_df), to_topic(run.spark, error_topic))


def alert_on_negative_pressure(run: StreamRun, subscription: str, output: str) -> None:
    """Write an alert with the value and factory for every negative reading as it arrives."""
    parsed_df = parse_lines(run.read_raw_topic(subscription, MESSAGE_SCHEMA))
    run.store("alerts", negative_alerts(parsed_df), output)


def sort_readings(
    run: StreamRun,
    subscription: str,
    output: str,
    threshold: float = LOW_PRESSURE_THRESHOLD,
) -> None:
    """Write all messages partitioned by ``route`` (``good``, ``bad`` or ``rejected``) and update the counters."""
    parsed_df = parse_lines(run.read_raw_topic(subscription, MESSAGE_SCHEMA), threshold)
    output_sink = to_folder(run.spark, output, ["route"])
    counter_sink = run.counter_sink("readings", reading_counters())
    run.start(
        "readings",
        parsed_df,
        fan_out((unchanged, output_sink), (unchanged, counter_sink)),
    )


def sort_archive(
    spark: SparkSession,
    archive: str,
    output: str,
    threshold: float = LOW_PRESSURE_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Partition archived messages by route in one pass, like ``sort_readings``, and return the written rows.

    :param strict: fail on an unparsable line instead of writing it as rejected.
    """
    messages = repartition_single_file(
        spark.read.schema(MESSAGE_SCHEMA).parquet(archive), archive
    )
    parsed_df = parse_lines(messages, threshold, strict)
    parsed_df.write.partitionBy("route").parquet(output)
    return spark.read.schema(parsed_df.schema).parquet(output)


def drop_redeliveries(
    run: StreamRun,
    subscription: str,
    output_topic: str,
    schema: str = MESSAGE_SCHEMA,
    allowed_delay: float | None = None,
    salts: int = 1,
) -> None:
    """Deduplicate an at-least-once topic into an output topic that contains each message exactly once.

    :param allowed_delay: watermark delay that bounds the deduplication state, at the cost of
        dropping messages that arrive later than that. By default all message IDs are retained.
    :param salts: number of salt buckets per message ID, to reduce skew if a producer may resend a message indefinitely.
    """
    deduplicated_df = deduplicate_messages(
        run.read_topic(subscription, schema),
        "message_id",
        "publish_time",
        allowed_delay,
        salts,
    )
    run.start(
        "unique",
        deduplicated_df,
        to_topic(run.spark, output_topic),
        settings=NO_EMPTY_BATCHES_CONF,
    )


def publish_readings_in_bulk(
    spark: SparkSession, topic: str, per_second: int, n_readings: int, seed: int = 0
) -> None:
    """Publish numbered test readings in one batch, timestamped from now at a simulated rate of ``per_second``."""
    if per_second < 1:
        raise ValueError(f"At least one reading per second is needed, got {per_second}")
    offset_micros = floor_div(
        F.col("message_id").cast("decimal(19, 0)") * MICROS_PER_SECOND, per_second
    )
    publish_time = from_epoch_micros(epoch_micros(processing_time()) + offset_micros)
    readings = generate_test_readings(spark.range(n_readings).toDF("message_id"), seed)
    publish(
        to_messages(readings, publish_time), topic, generate_unique_name("readings")
    )


def publish_readings_live(
    run: StreamRun, topic: str, per_second: int, seed: int = 0
) -> None:
    """Stream the same test readings as ``publish_readings_in_bulk`` at a fixed rate until stopped."""
    rate_stream = (
        run.spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    )
    readings = generate_test_readings(
        rate_stream.withColumnRenamed("value", "message_id"), seed
    )
    run.start(
        "readings",
        to_messages(readings, from_instant("timestamp")),
        to_topic(run.spark, topic),
    )


def _sums_table(spark: SparkSession, folder: str) -> UpsertTable:
    def merge_by_max_count(df: DataFrame) -> DataFrame:
        return df.groupBy(*_WINDOW_KEY_COLUMNS).agg(
            *(F.max(name).alias(name) for name in ("on_time", "late"))
        )

    schema = f"window_start timestamp_ntz, factory_code string, on_time {_SUMS_TYPE}, late {_SUMS_TYPE}"
    return UpsertTable(spark, folder, schema, merge_by_max_count)


def _upsert_sums(
    spark: SparkSession,
    archive: str,
    folder: str,
    window_seconds: float,
    delay: float,
    target_column: str,
) -> None:
    """Upsert the ``on_time`` or ``late`` sums of good readings where the reading count exceeds the stored count."""
    messages = spark.read.schema(_ARCHIVE_SCHEMA).parquet(archive)
    windowed_df = messages.withColumn(
        "window_start", window_start("publish_time", window_seconds)
    )
    is_late = F.col("arrival_time") >= plus_seconds(
        "window_start", window_seconds + delay
    )
    good_readings = filter_by_route(
        parse_lines(windowed_df.filter(is_late == (target_column == "late"))), GOOD
    )
    sums = good_readings.groupBy(*_WINDOW_KEY_COLUMNS).agg(
        F.expr(f"(count(*) AS n, sum(data_value) AS total) AS {target_column}")
    )

    table = _sums_table(spark, folder)
    stored_counts = (
        table.read()
        .filter(F.isnotnull(target_column))
        .select(*_WINDOW_KEY_COLUMNS, f"{target_column}.n")
    )
    updates = (
        sums.withColumn("n", F.col(target_column)["n"])
        .join(stored_counts, stored_counts.columns, "anti")
        .drop("n")
    )
    with staged(updates) as staged_updates:
        if not staged_updates.isEmpty():
            other_column = {"late": "on_time", "on_time": "late"}[target_column]
            table.upsert(
                staged_updates.withColumn(other_column, F.lit(None).cast(_SUMS_TYPE)),
                generate_unique_name(target_column),
            )


def _error_messages(parsed: DataFrame) -> DataFrame:
    return to_messages(filter_by_route(parsed, BAD))


def _rejected_lines(parsed: DataFrame) -> DataFrame:
    return filter_by_route(parsed, REJECTED).select(
        "message_id", "publish_time", "csv_line"
    )
