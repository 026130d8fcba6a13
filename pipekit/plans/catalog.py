"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pipekit.plans import (
    delivery,
    maps,
    payments,
    people,
    records,
    ride_streams,
    rides,
    scores,
    sensors,
    words,
)

_MODULES = (
    words,
    rides,
    ride_streams,
    maps,
    sensors,
    delivery,
    records,
    payments,
    people,
    scores,
)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def named_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public ``(spark, data_dir)`` function in this package, keyed by name."""
    return {
        name: Query(func, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters) == ["spark", "data_dir"]
    }
