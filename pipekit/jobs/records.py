"""Schema-driven loading, conversion and tokenization of records.

Invalid records never fail a job. Each is written to a dead-letter folder as a Parquet row with its
source columns, ``payload``, ``record``, ``reason`` and ``error_message``. Dead letters are
**not tokenized**, so their folder needs the same access controls as the input.
"""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.people import EXPORT_LINE_SCHEMA, validate_export_lines
from pipekit.functions.records import json_record
from pipekit.operators.joins import lookup_join
from pipekit.operators.tokenization import (
    BATCH_SIZE,
    TOKENIZER_FAILED,
    Tokenizer,
    tokenize,
)
from pipekit.operators.validation import get_valid_records, validate_records, rejected
from pipekit.session import run_concurrently
from pipekit.sources.commits import append_files_once, append_once, write_once
from pipekit.sources.files import (
    TYPED_FORMATS,
    validate_format,
    load_files,
    write_files,
)
from pipekit.sources.schemas import read_schema_file
from pipekit.sources.storage import (
    exists,
    qualify_path,
    repartition_single_file,
    staged,
)
from pipekit.sources.upserts import UpsertTable

_PEOPLE_SCHEMA = "ssn_token string, firstname string, lastname string, file_id bigint, line_no bigint, n_versions bigint"


class Tally(NamedTuple):
    """Row counts written to the output and dead-letter folders. They sum to the input row count."""

    n_records: int
    n_dead_letters: int


def convert_files(
    spark: SparkSession,
    schema_file: str,
    input_pattern: str,
    input_format: str,
    output: str,
    output_format: str,
    dead_letters: str,
    tokenizer: Tokenizer | None = None,
    batch_size: int = BATCH_SIZE,
    csv_header: bool = False,
    csv_multiline: bool | None = None,
) -> Tally:
    """Convert JSON, CSV, Avro or Parquet files, enforcing a schema and optionally tokenizing the records.

    :param schema_file: JSON file with a list of ``fields``, each with a name, a type and a mode.
    :param batch_size: number of records per tokenizer call. If a call fails, the whole batch is dead-lettered.
    :param csv_header: whether CSV input has a header row.
    :param csv_multiline: whether quoted CSV values span lines, which makes the files non-splittable. If
        omitted, it is detected with an extra scan.
    """
    input_format = validate_format(input_format)
    output_format = validate_format(output_format)
    schema = read_schema_file(spark, schema_file)
    validated_df = load_files(
        spark, input_pattern, input_format, schema, csv_header, csv_multiline
    )
    if tokenizer is None and input_format in TYPED_FORMATS:
        # With no parsing or tokenizer calls, scanning twice is cheaper than materializing the validation results.
        _require_new_folders(spark, output, dead_letters)
        return _write_outputs(validated_df, output, output_format, dead_letters)
    if input_format == "PARQUET":
        validated_df = repartition_single_file(validated_df, input_pattern)
    return write_validated_rows(
        validated_df, output, output_format, dead_letters, tokenizer, batch_size
    )


def load_documents(
    documents: DataFrame, schema_file: str, output: str, dead_letters: str
) -> Tally:
    """Validate the JSON documents in the ``payload`` column against a schema and write them as typed Parquet."""
    schema = read_schema_file(documents.sparkSession, schema_file)
    return write_validated_rows(
        validate_records(documents, json_record("payload", schema), schema),
        output,
        "PARQUET",
        dead_letters,
    )


def write_validated_rows(
    checked: DataFrame,
    output: str,
    output_format: str,
    dead_letters: str,
    tokenizer: Tokenizer | None = None,
    batch_size: int = BATCH_SIZE,
    batch_by: Sequence[Column] = (),
    keep: Sequence[str] = (),
) -> Tally:
    """Write each validated row to either the output or the dead-letter folder. Neither may already exist.

    :param keep: source columns to include in the output alongside the record.
    """
    output_format = validate_format(output_format)
    _require_new_folders(checked.sparkSession, output, dead_letters)
    with _materialize_rows(checked, tokenizer, batch_size, batch_by) as result_df:
        return _write_outputs(result_df, output, output_format, dead_letters, keep)


def replay_dead_letters(
    spark: SparkSession,
    dead_letters: str,
    output: str,
    output_format: str,
    remaining: str,
    tokenizer: Tokenizer,
    keep: Sequence[str] = (),
) -> None:
    """Retry failed tokenizer batches one row at a time and append the recovered records to the output.

    All other dead letters are copied to ``remaining``, which can itself be replayed. The results are
    persisted in the dead-letter folder, so replaying the same folder is idempotent.
    """
    output_format = validate_format(output_format)
    dead_letters_df = spark.read.parquet(dead_letters)
    is_non_retryable = F.col("reason") != TOKENIZER_FAILED
    error_columns = [
        name
        for name in ("reason", "error_message", "stacktrace")
        if name in dead_letters_df.columns
    ]
    retried_df = tokenize(
        dead_letters_df.withColumns(
            {name: F.when(is_non_retryable, F.col(name)) for name in error_columns}
        ),
        tokenizer,
        1,
    )

    write_once(spark, f"{dead_letters}/_replay/outcome", retried_df.write.parquet)
    result_df = spark.read.schema(retried_df.schema).parquet(
        f"{dead_letters}/_replay/outcome"
    )
    change_id = f"replay_{hashlib.sha256(qualify_path(spark, dead_letters).encode()).hexdigest()}"
    recovered_df = get_valid_records(result_df, *keep)
    append_files_once(
        spark,
        output,
        change_id,
        lambda folder: write_files(recovered_df, folder, output_format),
    )
    append_once(rejected(result_df), remaining, change_id)


def apply_delivery(
    spark: SparkSession,
    delivery: str,
    table_folder: str,
    dead_letters: str,
    tokenizer: Tokenizer,
) -> None:
    """Upsert a Parquet folder of export lines into the people table, skipping already processed export files."""
    upsert_people(
        spark.read.schema(EXPORT_LINE_SCHEMA).parquet(delivery),
        table_folder,
        dead_letters,
        tokenizer,
    )


def upsert_people(
    lines: DataFrame, table_folder: str, dead_letters: str, tokenizer: Tokenizer
) -> None:
    """Upsert the lines of complete export files into the people table, keyed by tokenized SSN.

    The line with the highest ``file_id`` and ``line_no`` is kept, regardless of arrival order. Each
    ``file_id`` is committed to the table's ledger together with its rows, so a redelivered file is a no-op.
    """
    table = people_table(lines.sparkSession, table_folder)
    file_ids = lines.select("file_id").distinct()
    with staged(
        file_ids.join(table.ledger(file_ids.schema), "file_id", "anti")
    ) as new_files:
        n_files, digest = new_files.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64("file_id")))
        ).first()
        if not n_files:
            return
        change_id = f"delivery_{n_files}_{digest}"
        with _materialize_rows(
            validate_export_lines(lookup_join(lines, new_files, ["file_id"])), tokenizer
        ) as result_df:
            append_once(rejected(result_df), dead_letters, change_id)
            people = get_valid_records(
                result_df, "file_id", "line_no"
            ).withColumnRenamed("ssn", "ssn_token")
            table.upsert(
                people.withColumn("n_versions", F.lit(1)), change_id, ledger=new_files
            )


def people_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table maintained by ``upsert_people``: each person's latest record and version count."""

    def merge_versions(df: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct("file_id", "line_no", "firstname", "lastname"))
        fields = (
            latest_record[name].alias(name)
            for name in ("firstname", "lastname", "file_id", "line_no")
        )
        return df.groupBy("ssn_token").agg(
            *fields, F.sum("n_versions").alias("n_versions")
        )

    return UpsertTable(spark, folder, _PEOPLE_SCHEMA, merge_versions)


def _require_new_folders(spark: SparkSession, *folders: str) -> None:
    for folder in folders:
        if exists(spark, folder):
            raise FileExistsError(folder)


def _write_outputs(
    checked: DataFrame,
    output: str,
    output_format: str,
    dead_letters: str,
    keep: Sequence[str] = (),
) -> Tally:
    write_records = partial(
        _write_and_count, get_valid_records(checked, *keep), output, output_format
    )
    write_dead_letters = partial(
        _write_and_count, rejected(checked), dead_letters, "PARQUET"
    )
    return Tally(
        *run_concurrently(checked.sparkSession, write_records, write_dead_letters)
    )


def _write_and_count(rows: DataFrame, folder: str, file_format: str) -> int:
    observation = Observation()
    write_files(
        rows.observe(observation, F.count("*").alias("n_rows")), folder, file_format
    )
    return observation.get["n_rows"]


@contextmanager
def _materialize_rows(
    checked: DataFrame,
    tokenizer: Tokenizer | None,
    batch_size: int = BATCH_SIZE,
    batch_by: Sequence[Column] = (),
) -> Iterator[DataFrame]:
    """Parse and tokenize once and stage the rows, so both outputs see the same validation result for each row."""
    result_df = checked.withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )
    if tokenizer is not None:
        result_df = tokenize(result_df, tokenizer, batch_size, batch_by)
    with staged(result_df) as staged_df:
        yield staged_df
