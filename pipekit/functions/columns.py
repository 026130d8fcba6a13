"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def as_type(data_type: DataType | str) -> DataType:
    """Parse a DDL string into a type or schema, or return an existing ``DataType`` unchanged."""
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is referenced repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters cannot inline it.

    Predicate pushdown copies a projected expression into the filter, which would reparse a document
    for every predicate on it. Filters on a generator's output are not pushed below the generator.
    """
    return F.explode(F.array(value))
