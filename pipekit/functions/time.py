"""Event-time helpers.

Throughout the library, timestamps are ``timestamp_ntz`` values in UTC. These functions operate on
microseconds since the Unix epoch, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName, as_column
from pipekit.functions.numbers import round_down

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_UP_TO_MINUTES = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
# Requires seconds (up to six fractional digits) and either Z or a +hh:mm offset.
DEVICE_TIME_PATTERN = _UP_TO_MINUTES + r":\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
# Also accepts omitted seconds, more fractional digits, and +hhmm or +hh offsets.
ISO_TIME_PATTERN = _UP_TO_MINUTES + r"(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def duration_micros(seconds: float) -> int:
    """Convert a window or gap duration to microseconds. The result must be positive."""
    micros = round(seconds * MICROS_PER_SECOND)
    if micros <= 0:
        raise ValueError(f"A duration must be positive, got {seconds} seconds")
    return micros


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return F.call_function("div", as_column(end) - as_column(start), _microsecond())


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), time)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + as_column(micros) * _microsecond()


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return from_epoch_micros(as_column(seconds).cast("bigint") * MICROS_PER_SECOND)


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def processing_time() -> Column:
    """Return the wall-clock time. In streaming, this is the micro-batch start time and is stable across retries."""
    return from_instant(F.current_timestamp())


def plus_seconds(time: ColumnOrName, seconds: float) -> Column:
    """Add a fixed number of seconds to ``time``."""
    return as_column(time) + F.lit(round(seconds * MICROS_PER_SECOND)) * _microsecond()


def window_start(time: ColumnOrName, seconds: float) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``time``."""
    return from_epoch_micros(round_down(epoch_micros(time), duration_micros(seconds)))


def parse_zoned_time(text: ColumnOrName, pattern: str = ISO_TIME_PATTERN) -> Column:
    """Parse an ISO-8601 string with Z or an offset to UTC. Return null for other formats or invalid dates."""
    text = as_column(text)
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.when(text.rlike(pattern), from_instant(with_seconds.try_cast("timestamp")))


def iso_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601 with millisecond precision, such as ``2025-06-13T18:00:00.250Z``."""
    time = as_column(time)
    datetime_prefix = F.overlay(F.substring(time.cast("string"), 1, 19), F.lit("T"), 11)
    millis = F.floor(F.pmod(epoch_micros(time), F.lit(MICROS_PER_SECOND)) / 1_000)
    return F.concat(
        datetime_prefix, F.lit("."), F.lpad(millis.cast("string"), 3, "0"), F.lit("Z")
    )
