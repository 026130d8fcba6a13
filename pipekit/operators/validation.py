"""Record validation that annotates each row, so one pass produces both valid records and dead letters.

A validated row has a ``record`` struct, a ``reason`` and an ``error_message``. The last two are null
if the record is valid. Any other columns hold source metadata.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipekit.functions.columns import ColumnOrName, prevent_inlining, named

MALFORMED = "malformed"

_MISSING_MESSAGE = "Required field '{}' is missing"


def validate_records(
    df: DataFrame,
    record: Column,
    schema: StructType,
    keep: Sequence[ColumnOrName] = ("*",),
) -> DataFrame:
    """Evaluate ``record`` once per row and validate it, retaining the ``keep`` columns.

    The reason is ``malformed`` if the record is null, and otherwise ``missing_<field>`` for the
    first required field of ``schema`` that is null.
    """
    parsed = F.col("record")
    reason = F.when(parsed.isNull(), MALFORMED)
    message = F.when(
        parsed.isNull(), f"Not a well-formed record of {schema.simpleString()}"
    )
    for name in _required_names(schema):
        reason = reason.when(parsed[name].isNull(), f"missing_{name}")
        message = message.when(parsed[name].isNull(), _MISSING_MESSAGE.format(name))
    records_df = df.select(*keep, prevent_inlining(record).alias("record"))
    return records_df.withColumns({"reason": reason, "error_message": message})


def get_valid_records(checked: DataFrame, *keep: str) -> DataFrame:
    """Return the valid records flattened into typed columns, preceded by the ``keep`` metadata columns."""
    return checked.filter(F.isnull("reason")).select(*keep, "record.*")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rejected rows (dead letters) with their source metadata, reason and error message."""
    return checked.filter(F.isnotnull("reason"))


def require(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Pass all rows through, but fail the job with ``message`` unless ``condition`` is true."""
    return df.filter(F.when(condition, True).otherwise(F.raise_error(message)))


def require_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Pass all rows through, but fail the job if a required field of ``schema`` is null."""
    for name in _required_names(schema):
        df = require(df, named(name).isNotNull(), F.lit(_MISSING_MESSAGE.format(name)))
    return df


def _required_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]
