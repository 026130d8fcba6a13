"""Create and write to tables in the session catalog. Table names have the form ``dataset.table``."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pipekit.functions.columns import as_type, named
from pipekit.operators.validation import require_fields
from pipekit.sources.commits import append_files_once, changed_partitions
from pipekit.sources.schemas import parse_compact_schema
from pipekit.sources.storage import TempFolder, exists

_SELF_DESCRIBING_PROVIDERS = ("parquet", "orc")
# Placeholder for a null value in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python workers."""
    schema = as_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_dataset(
    spark: SparkSession, dataset: str, folder: str | None = None
) -> None:
    """Create a dataset (Spark database) if it does not exist, located in ``folder`` or the default warehouse."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) {_location_clause(folder)}",
        [dataset],
    )


def create_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create a Parquet table and its dataset if they do not exist.

    Without a metastore, table metadata is lost when the session ends, but the data files remain. If the
    table's folder already exists, it is used as the location so that a restarted job sees its earlier rows.
    """
    if spark.catalog.tableExists(table):
        return
    dataset, _, table_name = table.rpartition(".")
    dataset = dataset or spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(dataset):
        create_dataset(spark, dataset)
    folder = f"{unquote(spark.catalog.getDatabase(dataset).locationUri)}/{table_name.lower()}"
    location = _location_clause(folder if exists(spark, folder) else None)
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({columns_ddl}) USING parquet {location}",
        [table],
    )


def load_table(rows: DataFrame, table: str, compact_schema: str) -> None:
    """Append ``rows`` to a table, creating it from a compact ``name:TYPE`` schema if needed.

    Columns are matched by name and cast to the schema's types; other columns are dropped. A null in
    a required field fails the load.
    """
    spark = rows.sparkSession
    schema = parse_compact_schema(compact_schema)
    create_table(spark, table, schema)
    _conform_to_schema(
        require_fields(_conform_to_schema(rows, schema), schema),
        spark.table(table).schema,
    ).write.insertInto(table)


class TableAppender:
    """Appends micro-batches to an existing Parquet or ORC table with exactly-once semantics.

    Spark's built-in ``toTable`` would create a missing table, and would hide any rows written to a
    file-based table before the stream started.
    """

    def __init__(self, spark: SparkSession, table: str):
        if not spark.catalog.tableExists(table):
            raise ValueError(f"Table {table} does not exist")
        metadata_rows = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [table]
        ).collect()
        metadata = {row.col_name: row.data_type for row in metadata_rows}
        self._provider = metadata.get("Provider", "").lower()
        if self._provider not in _SELF_DESCRIBING_PROVIDERS:
            raise ValueError(f"Table {table} must be stored as Parquet or ORC")
        self._spark = spark
        self._table = table
        self._folder = metadata["Location"]
        self._schema = spark.table(table).schema
        columns = (
            spark.catalog.listColumns(table)
            if "# Partition Information" in metadata
            else []
        )
        self._partition_by = [column.name for column in columns if column.isPartition]

    def append(self, rows: DataFrame, change_id: str) -> TempFolder | None:
        """Append ``rows`` using the table's schema, once per ``change_id``. Return the commit marker if it is new."""
        writer = _conform_to_schema(rows, self._schema).write.format(self._provider)
        commit_marker = append_files_once(
            self._spark,
            self._folder,
            change_id,
            writer.partitionBy(self._partition_by).save,
        )
        partitions = changed_partitions(
            self._spark, self._folder, change_id, len(self._partition_by)
        )
        if any(partitions):
            clauses = " ".join(map(_partition_clause, partitions))
            self._spark.sql(
                f"ALTER TABLE IDENTIFIER({_quote_sql_string(self._table)}) ADD IF NOT EXISTS {clauses}"
            )
        self._spark.catalog.refreshTable(self._table)
        return commit_marker


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns. If no name matches exactly, ignore case and underscores."""

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    def resolve_column(name: str) -> str:
        matches = (
            column
            for column in rows.columns
            if normalize_name(column) == normalize_name(name)
        )
        return name if name in rows.columns else next(matches, name)

    return rows.select(
        *(named(resolve_column(f.name)).cast(f.dataType).alias(f.name) for f in schema)
    )


def _partition_clause(folder_names: Sequence[str]) -> str:
    pairs = (map(unquote, name.split("=", 1)) for name in folder_names)
    assignments = (
        f"`{column}` = {'NULL' if value == _NULL_PARTITION else _quote_sql_string(value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _location_clause(folder: str | None) -> str:
    return "" if folder is None else f"LOCATION {_quote_sql_string(folder)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
