"""Per-machine reports on historical sensor readings. Redelivered messages are counted once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipekit.analytics.sensors import (
    LOW_PRESSURE_THRESHOLD,
    MACHINE_KEY_COLUMNS,
    parse_lines,
)
from pipekit.functions.numbers import is_finite
from pipekit.functions.time import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from pipekit.operators.learning import fit_logistic
from pipekit.operators.ordered import with_preceding_aggregates
from pipekit.operators.windows import aggregate_windows, find_gaps
from pipekit.sources.storage import materialize


def hourly_health(
    messages: DataFrame, threshold: float = LOW_PRESSURE_THRESHOLD
) -> DataFrame:
    """Count bad readings and summarize good ones per machine and hour, ignoring non-finite values."""
    value = F.col("data_value")
    good_value = F.when(value >= threshold, value)
    aggregates = {
        "n_readings": F.count("*"),
        "n_bad": F.count_if(value < threshold),
        "mean_good": F.avg(good_value),
        "stddev_good": F.stddev_samp(good_value),
        "max_good": F.max(good_value),
    }
    finite_readings = _parse_readings(messages).filter(is_finite(value)).distinct()
    hourly_stats = aggregate_windows(
        finite_readings, "publish_time", HOUR, MACHINE_KEY_COLUMNS, aggregates
    )
    return hourly_stats.select(
        *MACHINE_KEY_COLUMNS, F.col("window_start").alias("hour_start"), *aggregates
    )


def find_bad_reading_episodes(
    messages: DataFrame, threshold: float = LOW_PRESSURE_THRESHOLD
) -> DataFrame:
    """Return each run of consecutive bad readings per machine, with its recovery time.

    Bad readings belong to the same run if and only if they share the next good reading, so that
    reading provides both the grouping key and the recovery timestamp.
    """
    is_bad = F.col("data_value") < threshold
    sort_key = F.struct("at", "message_id")
    reverse_order = [F.bitwise_not("at"), F.bitwise_not("message_id")]
    lookahead = {"recovery": (F.min, F.when(~is_bad, sort_key))}
    bad_readings = with_preceding_aggregates(
        _parse_timed_readings(messages), MACHINE_KEY_COLUMNS, reverse_order, lookahead
    ).filter(is_bad)
    episodes = bad_readings.groupBy(*MACHINE_KEY_COLUMNS, "recovery").agg(
        F.min(sort_key).alias("first"),
        F.count("*").alias("n_readings"),
        F.min("data_value").alias("lowest_value"),
    )
    return episodes.select(
        F.col("first.message_id").alias("first_message_id"),
        *MACHINE_KEY_COLUMNS,
        from_epoch_micros("first.at").alias("started_at"),
        from_epoch_micros("recovery.at").alias("recovered_at"),
        "n_readings",
        "lowest_value",
    )


def find_reading_gaps(messages: DataFrame, gap_seconds: float = HOUR) -> DataFrame:
    """Find gaps of at least ``gap_seconds`` between a machine's consecutive readings."""
    gaps = find_gaps(
        _parse_readings(messages), "publish_time", gap_seconds, MACHINE_KEY_COLUMNS
    )
    return gaps.withColumnsRenamed(
        {"gap_start": "silent_from", "gap_end": "silent_until"}
    )


def fit_drift(
    messages: DataFrame,
    threshold: float = LOW_PRESSURE_THRESHOLD,
    min_span_seconds: int = HOUR,
) -> DataFrame:
    """Fit a least-squares line to each machine's good readings and return its slope and latest fitted value."""
    time_micros = F.col("at")
    value = F.col("data_value")
    good_readings = (
        _parse_timed_readings(messages)
        .filter(is_finite(value) & (value >= threshold))
        .distinct()
    )
    slope = F.regr_slope(value, time_micros)
    trends = good_readings.groupBy(*MACHINE_KEY_COLUMNS).agg(
        F.count("*").alias("n_readings"),
        (slope * (HOUR * MICROS_PER_SECOND)).alias("bar_per_hour"),
        (F.regr_intercept(value, time_micros) + slope * F.max(time_micros)).alias(
            "latest_level"
        ),
        (F.max(time_micros) - F.min(time_micros)).alias("span"),
    )
    return trends.filter(F.col("span") >= min_span_seconds * MICROS_PER_SECOND).drop(
        "span"
    )


def forecast_low_pressure(
    messages: DataFrame,
    train_until: datetime,
    threshold: float = LOW_PRESSURE_THRESHOLD,
) -> DataFrame:
    """Return the ``is_bad`` label and predicted ``risk`` for readings at or after ``train_until`` (UTC).
    Features use only strictly earlier readings from the same machine.

    A leak causes pressure to fall and stay low, so the model is a logistic regression on the
    machine's previous pressure, whether that reading was bad, and the time since its last bad reading.
    """
    value = F.col("data_value")
    finite_readings = _parse_timed_readings(messages).filter(is_finite(value))
    lookback = {
        "last": (F.max, F.struct("at", value)),
        "last_bad_at": (F.max, F.when(value < threshold, F.col("at"))),
    }
    history = with_preceding_aggregates(
        finite_readings, MACHINE_KEY_COLUMNS, ["at"], lookback
    )
    previous_value = F.col("last.data_value")
    seconds_since_bad = F.least(
        (F.col("last.at") - F.col("last_bad_at")) / MICROS_PER_SECOND, F.lit(HOUR)
    )
    features = {
        "log_seconds_well": F.round(F.log1p(seconds_since_bad)),
        "last_level": F.round(
            F.least(F.greatest(previous_value / threshold, F.lit(0.0)), F.lit(10.0)), 1
        ),
        "was_bad": (previous_value < threshold).cast("double"),
    }
    is_training = F.col("at") < epoch_micros(
        F.lit(train_until.isoformat()).cast("timestamp_ntz")
    )
    with_features = history.filter(F.isnotnull("last")).withColumns(features)
    examples = materialize(
        with_features.select(
            "message_id",
            (value < threshold).alias("is_bad"),
            is_training.alias("is_training"),
            *features,
        )
    )
    risk = fit_logistic(examples.filter("is_training"), list(features), "is_bad")
    return examples.filter("NOT is_training").select(
        "message_id", "is_bad", risk.alias("risk")
    )


def _parse_readings(messages: DataFrame) -> DataFrame:
    parsed = parse_lines(messages).filter(F.isnotnull("data_value"))
    return parsed.select(
        "message_id", "publish_time", *MACHINE_KEY_COLUMNS, "data_value"
    )


def _parse_timed_readings(messages: DataFrame) -> DataFrame:
    return (
        _parse_readings(messages)
        .withColumn("at", epoch_micros("publish_time"))
        .drop("publish_time")
    )
