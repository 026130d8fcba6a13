"""Strict parsing of JSON documents and CSV lines against a flat schema.

The record parsers return a struct matching the schema, or null if the input is malformed or a
value is invalid for its field type. Required fields are validated downstream, in
``pipekit.operators.validation``.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from pipekit.functions.columns import ColumnOrName, as_column, bind
from pipekit.functions.numbers import parse_number
from pipekit.functions.time import parse_zoned_time

# Matches a field and its trailing comma. The field is either quoted (inner quotes doubled) or has no quotes.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
# Matches strings that ``from_json`` may have coerced from an array, object, boolean or number.
_MAYBE_NON_STRING_PATTERN = (
    r'\A(?:[\[{"]|(?:true|false|-?Infinity|-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)\z)'
)

# Matches a JSON string. Group 1 captures a key and its colon; groups 2 and 3 capture only a value's quotes.
_JSON_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")'

# Types serialized as JSON strings.
_QUOTED_TYPES = (StringType, TimestampNTZType, DateType, BinaryType)
_CORRUPT_RECORD_COLUMN = "__corrupt"


def json_record(
    document: ColumnOrName, schema: StructType, single_quotes: bool = False
) -> Column:
    """Parse a string or UTF-8 bytes containing exactly one standard JSON object.

    Missing fields are null and extra fields are ignored. ``from_json`` alone is too permissive: it
    ignores trailing content and coerces any value to a string for string fields. Rejecting these
    cases requires additional parsing, which runs only for the few ambiguous documents.
    """
    text = as_column(document).cast("string")
    options = {
        "allowSingleQuotes": str(single_quotes),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }

    def parse_field(parsed: Column, field: StructField) -> tuple[Column, Column]:
        raw = parsed[field.name]
        if not _is_quoted(field):
            return raw, F.lit(True)
        # Parsing as a variant preserves the original JSON type.
        variant = F.from_json(
            text, StructType().add(field.name, VariantType()), options
        )[field.name]
        is_string = F.schema_of_variant(variant) == "STRING"
        value, is_valid = _parse_text_field(raw, field)
        return value, is_valid & F.when(
            raw.rlike(_MAYBE_NON_STRING_PATTERN), is_string
        ).otherwise(True)

    def build_record(parsed: Column) -> Column:
        is_well_formed = (
            parsed.isNotNull()
            & parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & _has_no_trailing_content(text)
        )
        return _build_record_if_valid(
            is_well_formed, schema, (parse_field(parsed, field) for field in schema)
        )

    raw_fields = [
        StructField(f.name, StringType() if _is_quoted(f) else f.dataType)
        for f in schema
    ]
    parsed = F.from_json(
        text, StructType(raw_fields).add(_CORRUPT_RECORD_COLUMN, StringType()), options
    )
    return F.when(F.is_valid_utf8(text), bind(parsed, build_record))


def json_field_types(document: ColumnOrName) -> Column:
    """Return each top-level ``field_name`` and ``json_type``, or null unless the input is one standard JSON object.

    No schema is required. Numbers without a fraction or exponent are integers. For duplicate keys, the last is kept.
    """
    text = as_column(document).cast("string")

    def parse_string_map(json: Column) -> Column:
        strict_options = {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        }
        return F.from_json(json, "map<string, string>", strict_options)

    def infer_field_type(field: Column) -> Column:
        value = field["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.rlike(r"\A-?\d+\z"), "integer")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .otherwise("float")
        )
        return F.struct(field["key"].alias("field_name"), json_type.alias("json_type"))

    def deduplicate_keys(fields: Column) -> Column:
        def is_last_occurrence(field: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(fields["key"], index + 2, F.size(fields)), field["key"]
            )

        has_unique_keys = F.size(F.array_distinct(fields["key"])) == F.size(fields)
        return F.when(has_unique_keys, fields).otherwise(
            F.filter(fields, is_last_occurrence)
        )

    # Blank out string values so their contents cannot be mistaken for another JSON type.
    fields = F.map_entries(
        parse_string_map(F.regexp_replace(text, _JSON_STRING_PATTERN, "$1$2$3"))
    )
    is_object = (
        F.is_valid_utf8(text)
        & parse_string_map(text).isNotNull()
        & _has_no_trailing_content(text)
    )
    return F.when(
        is_object, F.transform(bind(fields, deduplicate_keys), infer_field_type)
    )


def csv_record(line: ColumnOrName, schema: StructType) -> Column:
    """Parse a CSV line with exactly one value per schema field.

    Fields may be double-quoted, with inner quotes doubled; any other quote makes the line malformed.
    Empty fields become null, and whitespace is not trimmed.
    """
    line = as_column(line)
    terminated_line = F.concat(line, F.lit(","))
    quoted_fields = bind(
        F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD_PATTERN), 1),
        lambda matches: F.when(
            F.array_join(matches, ",") == line, F.transform(matches, _unquote)
        ),
    )
    fields = F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))

    def build_record(raw_values: Column) -> Column:
        nullable_values = [
            F.nullif(F.get(raw_values, index), F.lit(""))
            for index in range(len(schema))
        ]
        return F.when(
            F.size(raw_values) == len(schema),
            parse_text_record(nullable_values, schema),
        )

    return F.when(F.is_valid_utf8(line), bind(fields, build_record))


def parse_text_record(raw_values: Iterable[Column], schema: StructType) -> Column:
    """Parse one string per schema field into a struct, or return null if any conversion fails."""
    fields = (
        _parse_text_field(text, field)
        for text, field in zip(raw_values, schema, strict=True)
    )
    return _build_record_if_valid(F.lit(True), schema, fields)


def _build_record_if_valid(
    is_valid: Column, schema: StructType, fields: Iterable[tuple[Column, Column]]
) -> Column:
    values, field_checks = zip(*fields)
    record = F.struct(*(value.alias(name) for value, name in zip(values, schema.names)))
    return F.when(reduce(operator.and_, field_checks, is_valid), record)


def _is_quoted(field: StructField) -> bool:
    return isinstance(field.dataType, _QUOTED_TYPES)


def _has_no_trailing_content(text: Column) -> Column:
    """Check that only whitespace follows the leading JSON object in ``text``.

    The fast path applies when the only closing brace is the last character. Otherwise the text must parse
    as a single JSON array element, both at the end of an array and when followed by another element.
    """

    def count_elements(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return (F.instr(text, "}") == F.length(text)) | (
        (count_elements("]") == 1) & (count_elements(",0]") == 2)
    )


def _parse_text_field(text: Column, field: StructField) -> tuple[Column, Column]:
    """Parse a string as the field's type and return ``(value, is_valid)``."""
    match field.dataType:
        case StringType():
            return text, F.lit(True)
        case TimestampNTZType():
            value = parse_zoned_time(text)
        case DateType():
            value = F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
        case DoubleType():
            value = parse_number(text)
        case BinaryType():
            value = F.try_to_binary(text, F.lit("base64"))
        case data_type:
            value = text.try_cast(data_type)
    return value, text.isNull() | value.isNotNull()


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
