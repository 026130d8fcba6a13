"""Parse and classify CSV pressure readings from factory machines.

Each line contains a source timestamp, ``factory_code``, ``machine_id``, ``variable_name`` and ``data_value``.
Lines are split on commas with no quote handling, and extra fields are ignored. All transformations
are stateless and support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import prevent_inlining
from pipekit.functions.numbers import (
    deterministic_choice,
    deterministic_normal,
    parse_number,
)
from pipekit.functions.time import (
    DEVICE_TIME_PATTERN,
    iso_text,
    micros_between,
    parse_zoned_time,
    processing_time,
)
from pipekit.operators.validation import require

MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp_ntz, csv_line string"
MACHINE_KEY_COLUMNS = ["factory_code", "machine_id"]
READING_FIELDS = [*MACHINE_KEY_COLUMNS, "variable_name", "data_value"]

GOOD, BAD, REJECTED = "good", "bad", "rejected"
# Readings below this pressure (in bar) are routed as bad.
LOW_PRESSURE_THRESHOLD = 10.0
# Alert template for negative readings, formatted with the value and factory code.
ALERT_TEXT = "Received negative pressure value (%s) from factory %s"

# Parameters for synthetic test readings.
TEST_FACTORIES = [f"factory{n}" for n in (1, 2, 4, 5, 6, 7, 8, 9, 10, 11)]
TEST_MACHINES = [f"machine{n}" for n in range(1, 13)]
TEST_VARIABLE = "pressureInBar"
TEST_MEAN, TEST_DEVIATION = 60.0, 12.0


def parse_lines(
    messages_df: DataFrame,
    threshold: float = LOW_PRESSURE_THRESHOLD,
    strict: bool = False,
    own_time: bool = False,
) -> DataFrame:
    """Parse ``csv_line`` into reading columns and assign each row a ``route``.

    Values below the threshold are ``bad``; all others, including NaN, are ``good``. Lines without a
    numeric fifth field are ``rejected`` with null reading columns, or fail the job if ``strict`` is set.

    :param own_time: use the line's first field as ``source_time``. Processing time is used by default
        because machine clocks are unreliable.
    """
    value = F.col("data_value")
    split_df = messages_df.withColumn(
        "_fields", prevent_inlining(F.split("csv_line", ",", 6))
    )
    parsed_df = split_df.withColumn(
        "data_value", prevent_inlining(parse_number(F.get("_fields", 4)))
    )
    if strict:
        parsed_df = require(
            parsed_df,
            value.isNotNull(),
            F.format_string("Not a sensor reading: %s", "csv_line"),
        )
    route = (
        F.when(value.isNull(), REJECTED).when(value < threshold, BAD).otherwise(GOOD)
    )
    string_fields = {
        "source_time": F.get("_fields", 0) if own_time else iso_text(processing_time()),
        **{
            name: F.get("_fields", index)
            for index, name in enumerate(READING_FIELDS[:-1], start=1)
        },
    }
    fields = (
        F.when(value.isNotNull(), text).alias(name)
        for name, text in string_fields.items()
    )
    return parsed_df.select(*messages_df.columns, route.alias("route"), *fields, value)


def reading_history(parsed: DataFrame) -> DataFrame:
    """Return non-rejected readings with UTC source time and publish lag (null without a valid zoned timestamp)."""
    readings_df = parsed.filter(F.col("route") != REJECTED)
    timestamped_df = readings_df.withColumn(
        "measured_at", parse_zoned_time("source_time", DEVICE_TIME_PATTERN)
    )
    lag = micros_between("measured_at", "publish_time").alias("lag_micros")
    return timestamped_df.select(
        "message_id", "source_time", *READING_FIELDS, "measured_at", lag
    )


def filter_by_route(parsed: DataFrame, route: str) -> DataFrame:
    """Return the parsed rows assigned to ``route``."""
    return parsed.filter(F.col("route") == route)


def negative_alerts(parsed: DataFrame) -> DataFrame:
    """Return an alert for each negative reading."""
    alert = F.format_string(
        ALERT_TEXT, F.col("data_value").cast("string"), "factory_code"
    )
    return parsed.filter("data_value < 0").select(
        "message_id", "factory_code", "data_value", alert.alias("alert_text")
    )


def reading_counters() -> dict[str, Column]:
    """Return count aggregates over parsed rows, keyed by counter name."""
    route = F.col("route")
    return {
        "message-counter": F.count("*"),
        "rejected-counter": F.count_if(route == REJECTED),
        "good-counter": F.count_if(route == GOOD),
        "bad-counter": F.count_if(route == BAD),
        "negative-counter": F.count_if(F.col("data_value") < 0),
    }


def to_messages(readings_df: DataFrame, time: Column | None = None) -> DataFrame:
    """Serialize readings as unescaped CSV messages starting with ``time`` (processing time by default)."""
    time = processing_time() if time is None else time
    line = F.concat_ws(
        ",", iso_text(time), *(F.col(name).cast("string") for name in READING_FIELDS)
    )
    return readings_df.select(
        "message_id", time.alias("publish_time"), line.alias("csv_line")
    )


def generate_test_readings(message_ids_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a synthetic reading that depends only on ``seed`` and the row's ``message_id``."""
    return message_ids_df.withColumns(
        {
            "factory_code": deterministic_choice(
                TEST_FACTORIES, seed, "factory", "message_id"
            ),
            "machine_id": deterministic_choice(
                TEST_MACHINES, seed, "machine", "message_id"
            ),
            "variable_name": F.lit(TEST_VARIABLE),
            "data_value": TEST_MEAN
            + TEST_DEVIATION * deterministic_normal(seed, "pressure", "message_id"),
        }
    )
