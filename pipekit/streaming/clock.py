"""Manage the event-time column that drives Spark's watermark."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName, as_column
from pipekit.functions.time import (
    DAY,
    MICROS_PER_SECOND,
    duration_micros,
    epoch_micros,
    from_epoch_micros,
    processing_time,
)
from pipekit.streaming.run import StreamRun

CLOCK_COLUMN = "_clock"
# Maximum amount by which a valid event time may be ahead of processing time.
CLOCK_SKEW_SECONDS = DAY

_YEAR_MICROS = 366 * DAY * MICROS_PER_SECOND
# Supported range on either side of the Unix epoch. All derived values still fit in 64 bits.
_SPAN_MICROS = 70_000 * _YEAR_MICROS
# Exceeds the clock's entire range, so no row can advance the watermark with this delay.
_NEVER_MICROS = 145_000 * _YEAR_MICROS
END_OF_TIME_MICROS = 2 * _NEVER_MICROS


def is_valid_event_time(micros: Column, allowed_delay: float | None) -> Column:
    """Check whether an event time, in epoch microseconds, is within the accepted range.

    With a watermark delay, a single future timestamp would close all windows and make all subsequent rows late.
    """
    max_allowed_micros = (
        epoch_micros(processing_time()) + CLOCK_SKEW_SECONDS * MICROS_PER_SECOND
    )
    return micros.between(
        -_SPAN_MICROS, _SPAN_MICROS if allowed_delay is None else max_allowed_micros
    )


class Clock:
    """Tracks event time with a watermark delay of ``allowed_delay`` seconds; None waits for the stream to end.

    Spark's watermark starts at the Unix epoch, so rows from devices with unset clocks could be late from
    the start. To avoid this, event times are shifted far forward by a whole number of windows.
    """

    def __init__(
        self,
        window_seconds: float,
        allowed_delay: float | None,
        runs_ahead: bool = True,
    ):
        self._size = duration_micros(window_seconds)
        self._allowed_delay = allowed_delay
        self.lead_micros = (
            (_SPAN_MICROS // self._size + 2) * self._size if runs_ahead else 0
        )

    def attach(
        self, df: DataFrame, time: ColumnOrName, run: StreamRun | None = None
    ) -> DataFrame:
        """Add the watermarked clock column, dropping rows with a null time. An invalid time fails the query."""
        time, micros = as_column(time), epoch_micros(time)
        error_message = F.format_string(
            "The time %s is not believable; set such rows aside first",
            time.cast("string"),
        )
        valid_micros = F.when(
            is_valid_event_time(micros, self._allowed_delay), micros
        ).otherwise(F.raise_error(error_message))
        return self.watch(df.filter(time.isNotNull()), valid_micros, run)

    def watch(self, df: DataFrame, micros: Column, run: StreamRun | None) -> DataFrame:
        """Add a watermarked clock column from validated ``micros``. Draining ``run`` closes every window."""
        clock_df = df.withColumn(
            CLOCK_COLUMN, F.timestamp_micros(micros + self.lead_micros)
        )
        end = F.timestamp_micros(F.lit(END_OF_TIME_MICROS))
        if run is not None:
            clock_df = clock_df.unionByName(
                run.end_marker().select(end.alias(CLOCK_COLUMN)),
                allowMissingColumns=True,
            )
        delay_millis = (
            _NEVER_MICROS // 1_000
            if self._allowed_delay is None
            else math.ceil(self._allowed_delay * 1_000)
        )
        # Filter out the end marker, the only row with the sentinel timestamp.
        return clock_df.withWatermark(
            CLOCK_COLUMN, f"{delay_millis} milliseconds"
        ).filter(F.col(CLOCK_COLUMN) < end)

    def window(self) -> Column:
        """Return the tumbling window over the clock column."""
        return F.window(CLOCK_COLUMN, f"{self._size} microseconds")

    def window_end_millis(self) -> Column:
        """Return the earliest watermark, in milliseconds, that closes the row's window."""
        micros = F.unix_micros(CLOCK_COLUMN)
        return F.call_function(
            "div", micros - micros % self._size + (self._size + 999), F.lit(1_000)
        )

    def read(self, column: str, plus_micros: int = 0) -> Column:
        """Convert a shifted clock timestamp back to event time, adding ``plus_micros``."""
        return from_epoch_micros(
            F.unix_micros(column) - (self.lead_micros - plus_micros)
        )
