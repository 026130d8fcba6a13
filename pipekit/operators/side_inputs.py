"""Side inputs: make a scalar, a small list, a dictionary or a per-window value available to every row."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName
from pipekit.functions.numbers import floor_div, round_down
from pipekit.operators.joins import BROADCAST_ROWS, is_broadcastable, lookup_join
from pipekit.operators.validation import require

MAX_SIDE_LIST_ROWS = 10_000


@dataclass(frozen=True)
class SideTable:
    """A small table loaded in full for user code. Pass it as an argument to ``generate_rows``.

    Each row becomes an *entry*: a tuple, or a scalar if there is only one column.
    """

    table: DataFrame
    view: Callable[[list[tuple]], Any]
    max_rows: int = BROADCAST_ROWS

    @classmethod
    def as_list(cls, df: DataFrame) -> Self:
        """Expose the table as a list of entries, which also serves as an iterable side input."""
        return cls(df, lambda rows: list(map(_to_entry, rows)))

    @classmethod
    def as_dict(cls, df: DataFrame, n_keys: int = 1) -> Self:
        """Expose the table as a dictionary from the first ``n_keys`` columns to the rest. Keys must be unique."""

        def to_dict(rows: list[tuple]) -> dict:
            entries = {_to_entry(row[:n_keys]): _to_entry(row[n_keys:]) for row in rows}
            if len(entries) < len(rows):
                raise ValueError("The side table holds a key more than once")
            return entries

        return cls(df, to_dict)

    @classmethod
    def as_value(cls, df: DataFrame) -> Self:
        """Expose the table as a single entry. It must have exactly one row."""

        def to_singleton(rows: list[tuple]) -> Any:
            if len(rows) != 1:
                raise ValueError(f"A single value needs one row, got {len(rows)}")
            return _to_entry(rows[0])

        return cls(df, to_singleton)

    def load(self) -> Any:
        """Check the table's size and collect it to the driver. Raise rather than truncate if it is too large."""
        if not is_broadcastable(self.table, self.max_rows):
            raise ValueError(
                "The side table is too large for memory; join to it with lookup_join"
            )
        return self.view(
            list(zip(*(column.to_pylist() for column in self.table.toArrow().columns)))
        )


def side_value(side_df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``side_df`` as a scalar subquery, computed once."""
    return side_df.agg(agg_expr).scalar()


def side_top(side_df: DataFrame, value_col: str, n: int) -> Column:
    """Return a scalar subquery with the ``n`` largest non-null values of ``value_col`` as a descending array."""
    if not 0 < n <= MAX_SIDE_LIST_ROWS:
        raise ValueError(f"A side list holds 1 to {MAX_SIDE_LIST_ROWS} values, got {n}")
    top_df = side_df.select(value_col).dropna().orderBy(F.desc(value_col)).limit(n)
    return side_value(top_df, F.sort_array(F.collect_list(value_col), asc=False))


def side_list(side_df: DataFrame) -> Column:
    """Return all rows of ``side_df`` as a sorted array of structs, after checking its size."""
    if not is_broadcastable(side_df, MAX_SIDE_LIST_ROWS):
        raise ValueError(
            "The side input is too large for a list; join to it with lookup_join"
        )
    return side_value(side_df, F.sort_array(F.collect_list(F.struct("*"))))


def require_unique_keys(df: DataFrame, *keys: str) -> None:
    """Raise ``ValueError`` if ``df`` contains duplicate keys."""
    duplicate_key = df.groupBy(*keys).count().filter("count > 1").drop("count").first()
    if duplicate_key is not None:
        raise ValueError(
            f"The dictionary holds {duplicate_key.asDict()} more than once"
        )


def window_lookup(
    df: DataFrame,
    side_df: DataFrame,
    value_col: str,
    epoch_seconds: ColumnOrName,
    main_window_seconds: int,
    side_window_seconds: int,
    strict: bool = True,
) -> DataFrame:
    """Look up ``value_col`` for each row from the matching tumbling window of the side input.

    A main window maps to the side window that contains its last instant. A value timestamped after the
    row still applies, and values are not forward-filled into later windows. Adds ``value_col``, which is
    null unless the side window has exactly one row, and ``n_values``, the side window's row count.

    :param epoch_seconds: the event time in both inputs, in whole seconds since the Unix epoch.
    :param strict: fail if a required side window does not have exactly one value.
    """
    if main_window_seconds < 1 or side_window_seconds < 1:
        raise ValueError("Windows must last at least one second")
    lookup_df = side_df.groupBy(
        floor_div(epoch_seconds, side_window_seconds).alias("_window")
    ).agg(
        F.count("*").alias("n_values"),
        F.when(F.count("*") == 1, F.first(value_col)).alias(value_col),
    )
    last_second = round_down(epoch_seconds, main_window_seconds) + (
        main_window_seconds - 1
    )
    windowed_df = df.withColumn("_window", floor_div(last_second, side_window_seconds))
    joined_df = lookup_join(windowed_df, lookup_df, ["_window"], "left").fillna(
        {"n_values": 0}
    )
    if strict:
        template = f"Expected one {value_col} in the window from second %s, found %s"
        error_message = F.format_string(
            template, F.col("_window") * side_window_seconds, "n_values"
        )
        joined_df = require(joined_df, F.col("n_values") == 1, error_message)
    return joined_df.drop("_window")


def _to_entry(values: tuple) -> Any:
    return values[0] if len(values) == 1 else values
