"""Readers and writers for text, JSON, CSV, Avro and Parquet files.

``write_files`` and ``read_files`` round-trip data losslessly. Use ``load_files`` for external files:
it validates every record and flags invalid ones instead of failing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from pipekit.functions.columns import named
from pipekit.functions.records import csv_record, json_record, parse_text_record
from pipekit.functions.time import from_instant
from pipekit.operators.validation import validate_records
from pipekit.sources.storage import generate_unique_name

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark data source name and options for each format.
FORMATS = {
    "JSON": ("json", _TIMESTAMP_OPTIONS),
    "CSV": ("csv", {**_TIMESTAMP_OPTIONS, **_CSV_DIALECT, "lineSep": "\n"}),
    "AVRO": ("org.apache.spark.sql.avro.AvroFileFormat", {}),
    "PARQUET": ("parquet", {}),
}
# Formats that store type information, so their records need no parsing.
TYPED_FORMATS = ("AVRO", "PARQUET")
_CORRUPT_RECORD_COLUMN = "__corrupt"
# Matches any number of complete fields, quoted or unquoted, followed by an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'


def validate_format(file_format: str) -> str:
    """Return the uppercase format name, or raise ValueError if the format is unsupported."""
    if file_format.upper() not in FORMATS:
        raise ValueError(f"Unknown format {file_format!r}; use {', '.join(FORMATS)}")
    return file_format.upper()


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read matching UTF-8 files into one ``line_text`` row per line, decompressing them if needed."""
    return spark.read.text(pattern).withColumnRenamed("value", "line_text")


def write_files(rows: DataFrame, folder: str, file_format: str) -> None:
    """Write ``rows`` to a new folder.

    CSV files have a header row and encode nulls as empty fields and empty strings as ``""``. In
    CSV and JSON, timestamps are ISO-8601 strings and binary values are Base64-encoded.
    """
    source, options = FORMATS[validate_format(file_format)]
    if source == "csv":
        rows = rows.withColumns(
            {name: _base64(name) for name in _names_of_type(rows.schema, BinaryType())}
        )
    rows.write.format(source).options(**options).save(folder)


def read_files(
    spark: SparkSession, pattern: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by ``write_files``. A record that does not match ``schema`` fails the job."""
    source, options = FORMATS[validate_format(file_format)]
    reader = spark.read.format(source).options(**options, mode="FAILFAST")
    if source != "csv":
        return reader.schema(schema).load(pattern)
    binary_cols = _names_of_type(schema, BinaryType())
    rows = (
        reader.options(**_lossless_csv_read_options())
        .schema(_replace_field_types(schema, binary_cols, StringType()))
        .load(pattern)
    )
    return rows.withColumns({name: F.unbase64(named(name)) for name in binary_cols})


def load_files(
    spark: SparkSession,
    pattern: str,
    file_format: str,
    schema: StructType,
    csv_header: bool = False,
    csv_multiline: bool | None = None,
) -> DataFrame:
    """Read and validate records (see ``validate_records``), adding ``source_file`` and ``payload`` columns.

    JSON and CSV files have one record per line, terminated by LF or CRLF but never by a lone CR.
    CSV with a header is read using the same dialect as ``write_files``. Avro and Parquet fields
    that are not in the schema are not read.

    :param csv_multiline: whether quoted values span lines (CSV with a header only). If true, each file is read
        by a single task. If omitted, it is detected with a parallel scan of the files.
    """
    file_format = validate_format(file_format)
    if file_format in TYPED_FORMATS:
        tz_aware_cols = (
            _zoned_avro_fields(spark, pattern, schema) if file_format == "AVRO" else []
        )
        rows = read_files(
            spark,
            pattern,
            file_format,
            _replace_field_types(schema, tz_aware_cols, TimestampType()),
        )
        fields = (
            (
                from_instant(named(name)).alias(name)
                if name in tz_aware_cols
                else named(name)
            )
            for name in schema.names
        )
        payload = F.lit(None).cast("string")
        record = F.struct(*fields)
    elif file_format == "CSV" and csv_header:
        string_schema = StructType(
            [
                StructField(n, StringType())
                for n in [*schema.names, _CORRUPT_RECORD_COLUMN]
            ]
        )
        options = {
            **_CSV_DIALECT,
            **_lossless_csv_read_options(),
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }
        if csv_multiline is None:
            csv_multiline = _has_unclosed_quote(spark, pattern)
        line_options = (
            {}
            if csv_multiline
            else {
                "multiLine": "false",
                "lineSep": _detect_line_separator(spark, pattern),
            }
        )
        rows = (
            spark.read.options(**options | line_options)
            .schema(string_schema)
            .csv(pattern)
        )
        fields = [named(name) for name in schema.names]
        payload = F.coalesce(
            _CORRUPT_RECORD_COLUMN, F.to_csv(F.struct(*fields), _CSV_DIALECT)
        )
        record = F.when(
            F.isnull(_CORRUPT_RECORD_COLUMN), parse_text_record(fields, schema)
        )
    else:
        rows = spark.read.text(pattern, lineSep="\n")
        line = F.col("value")
        payload = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        record = (json_record if file_format == "JSON" else csv_record)(payload, schema)
    source_file = rows.metadataColumn("_metadata")["file_path"].alias("source_file")
    return validate_records(
        rows, record, schema, keep=[source_file, payload.alias("payload")]
    )


def _has_unclosed_quote(spark: SparkSession, pattern: str) -> bool:
    """Return whether any line of the CSV files ends inside a quoted value."""
    return (
        not spark.read.text(pattern, lineSep="\n")
        .filter(F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )


def _detect_line_separator(spark: SparkSession, pattern: str) -> str:
    """Detect the line separator from the first file's header. By default, Spark would also split on a lone CR."""
    header = spark.read.text(pattern, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _lossless_csv_read_options() -> dict[str, str]:
    # Use a unique null sentinel so that an unquoted empty field is read as null and "" as an empty string.
    return {
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": generate_unique_name("null"),
    }


def _zoned_avro_fields(
    spark: SparkSession, pattern: str, schema: StructType
) -> list[str]:
    """Return the schema's TimestampNTZ columns that the files store as UTC instants, as most Avro writers do."""
    ntz_cols = _names_of_type(schema, TimestampNTZType())
    if not ntz_cols:
        return []
    file_schema = spark.read.format(FORMATS["AVRO"][0]).load(pattern).schema
    return [
        name
        for name in _names_of_type(file_schema, TimestampType())
        if name in ntz_cols
    ]


def _names_of_type(schema: StructType, data_type: DataType) -> list[str]:
    return [field.name for field in schema if field.dataType == data_type]


def _replace_field_types(
    schema: StructType, names: list[str], data_type: DataType
) -> StructType:
    return StructType(
        [StructField(f.name, data_type) if f.name in names else f for f in schema]
    )


def _base64(name: str) -> Column:
    return F.replace(F.base64(named(name)), F.lit("\r\n"))
