"""Export Parquet data to other file formats, text shards and catalog tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from pipekit.operators.validation import require_fields
from pipekit.session import run_concurrently
from pipekit.sources.files import FORMATS, validate_format, write_files
from pipekit.sources.schemas import parse_compact_schema
from pipekit.sources.shards import DEFAULT_HEADER, DEFAULT_TEMPLATE, write_shards
from pipekit.sources.tables import load_table


def export_table(
    spark: SparkSession,
    source: str,
    schema: str,
    output: str,
    formats: Sequence[str] = tuple(FORMATS),
) -> None:
    """Export a Parquet table losslessly, with one output directory per format.

    :param schema: the fields to export, such as ``id:INTEGER:REQUIRED,name:STRING``. A null in a
        required field fails the job.
    """
    export_schema, formats = parse_compact_schema(schema), [
        validate_format(fmt) for fmt in formats
    ]
    df = require_fields(spark.read.schema(export_schema).parquet(source), export_schema)
    run_concurrently(
        spark, *(partial(write_files, df, f"{output}/{fmt}", fmt) for fmt in formats)
    )


def export_lines(
    spark: SparkSession,
    source: str,
    prefix: str,
    suffix: str = "",
    column: str = "line_text",
    n_shards: int = 0,
    header: str = DEFAULT_HEADER,
    template: str = DEFAULT_TEMPLATE,
    newlines: bool = True,
) -> list[str]:
    """Write a string column of a Parquet table to text shards with headers and return their paths.

    :param suffix: the filename suffix; ending it with ``.gz`` or ``.bz2`` enables compression.
    :param n_shards: the number of shards; 0 uses the input partitioning.
    :param template: the shard numbering template; an empty template writes a single file.
    """
    lines_df = spark.read.schema(StructType().add(column, StringType())).parquet(source)
    return write_shards(lines_df, prefix, suffix, n_shards, header, template, newlines)


def load_into_table(
    spark: SparkSession, source: str, table: str, schema: str, condition: str = "true"
) -> None:
    """Append Parquet rows to a catalog table, creating the table and its dataset if missing.

    :param schema: the target columns, such as ``id:INTEGER,name:STRING``. Other columns are dropped.
    :param condition: a SQL predicate that selects the rows to load, such as a single-day filter.
    """
    load_table(spark.read.parquet(source).filter(condition), table, schema)
