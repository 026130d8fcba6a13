"""Parse user-supplied schemas from a compact ``name:TYPE`` list or a JSON file of field names, types and modes."""

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pipekit.sources.storage import read_text_file

# Supported type names and their Spark data types.
TYPES = {
    "STRING": StringType(),
    "BYTES": BinaryType(),
    "INTEGER": LongType(),
    "INT64": LongType(),
    "FLOAT": DoubleType(),
    "FLOAT64": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
}
# A required field must not be null.
REQUIRED = "REQUIRED"
NULLABLE = "NULLABLE"


def parse_compact_schema(text: str) -> StructType:
    """Read a list such as ``id:INTEGER:REQUIRED,name:STRING``; the mode is optional."""
    entries = [[part.strip() for part in entry.split(":")] for entry in text.split(",")]
    if any(len(entry) not in (2, 3) for entry in entries):
        raise ValueError(
            f"Expected name:TYPE entries separated by commas, got {text!r}"
        )
    return _build_struct(_build_field(*entry) for entry in entries)


def parse_json_schema(text: str) -> StructType:
    """Parse a JSON schema of the form ``{"fields": [{"name": ..., "type": ..., "mode": ...}, ...]}``."""
    try:
        entries = [
            (f["name"], f["type"], f.get("mode", NULLABLE))
            for f in json.loads(text)["fields"]
        ]
    except (KeyError, TypeError) as error:
        raise ValueError(
            "A schema needs a list of 'fields', each with a name and a type"
        ) from error
    return _build_struct(_build_field(*entry) for entry in entries)


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read a JSON schema from any file system accessible to Spark."""
    return parse_json_schema(read_text_file(spark, path))


def schema_as_json(schema: StructType) -> str:
    """Serialize ``schema`` to the JSON format accepted by ``parse_json_schema``."""
    type_names = {data_type: name for name, data_type in reversed(TYPES.items())}
    fields = [
        {
            "name": f.name,
            "type": type_names[f.dataType],
            "mode": NULLABLE if f.nullable else REQUIRED,
        }
        for f in schema
    ]
    return json.dumps({"fields": fields}, indent=2)


def _build_field(name: str, type_name: str, mode: str = NULLABLE) -> StructField:
    if type_name not in TYPES:
        raise ValueError(
            f"Field {name!r} has unknown type {type_name!r}; use {', '.join(TYPES)}"
        )
    if mode not in (REQUIRED, NULLABLE):
        raise ValueError(
            f"Field {name!r} has unknown mode {mode!r}; use {REQUIRED} or {NULLABLE}"
        )
    return StructField(name, TYPES[type_name], nullable=mode == NULLABLE)


def _build_struct(fields: Iterable[StructField]) -> StructType:
    schema = StructType(list(fields))
    names = [name.lower() for name in schema.names]
    if not names or "" in names or len(set(names)) < len(names):
        raise ValueError(
            f"A schema needs distinct, non-empty field names, got {schema.names}"
        )
    return schema
