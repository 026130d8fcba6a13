"""Queries that load, validate and tokenize records."""

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.people import validate_export_lines, line_batch_keys
from pipekit.jobs.records import (
    convert_files,
    write_validated_rows,
    load_documents,
    replay_dead_letters,
)
from pipekit.operators.routing import union_labelled
from pipekit.operators.tokenization import TOKENIZER_FAILED, HmacTokenizer, Tokenizer
from pipekit.plans.rides import RIDE_DOCUMENTS_SQL, ZONED_TIME_SQL
from pipekit.plans.tables import Workspace, read_raw_table, table_path

# Spark config key for the tokenizer secret. Spark redacts its value in logs.
SECRET_SETTING = "spark.pipekit.tokenizer.secret"
# Fallback environment variable, used when the config key is not set.
SECRET_VARIABLE = "PIPEKIT_TOKENIZER_SECRET"
_LINE = ["file_id", "line_no"]
_WELL_FORMED_SSN = re.compile(r"[0-9-]*")

PERSON_LINES_SQL = r"""
WITH parsed AS (
    SELECT *, CASE WHEN file_format = 'JSON' THEN try_cast(line_text AS JSON) END AS doc,
           CASE WHEN file_format = 'CSV'
                 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){3}')
                THEN [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                      FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)]
           END AS csv,
           ['$.ssn', '$.firstname', '$.lastname'] AS paths
    FROM person_lines),
typed AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT'
                    AND list_has_all(['VARCHAR', 'NULL'], [json_type(doc, p) FOR p IN paths])
                   THEN [json_extract_string(doc, p) FOR p IN paths] ELSE csv END AS fields
    FROM parsed)
SELECT file_id, line_no, file_format, line_text,
       fields[1] AS ssn, fields[2] AS firstname, fields[3] AS lastname,
       CASE WHEN fields IS NULL THEN 'malformed' WHEN ssn IS NULL THEN 'missing_ssn'
            WHEN firstname IS NULL THEN 'missing_firstname' END AS reason
FROM typed
"""
BATCHED_LINES_SQL = f"""
SELECT *, regexp_matches(ssn, '[^0-9-]') AS is_bad,
       bool_or(is_bad) OVER (PARTITION BY file_id, floor((line_no - 1) / 100)) AS batch_fails
FROM ({PERSON_LINES_SQL}) WHERE reason IS NULL
"""


def session_tokenizer(spark: SparkSession, *fields: str) -> HmacTokenizer:
    """Create a tokenizer for ``fields``. The secret must be set in the Spark config or the environment."""
    secret = spark.conf.get(SECRET_SETTING, None) or os.environ.get(SECRET_VARIABLE)
    if not secret:
        raise ValueError(
            f"Tokenizing needs a secret: set {SECRET_SETTING} or {SECRET_VARIABLE}"
        )
    return HmacTokenizer(fields, secret.encode())


def schema_enforced_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ride messages that conform to a schema file's types and required fields."""
    workspace = Workspace(spark, "load")
    fields = "ride_id:STRING:REQUIRED,timestamp:TIMESTAMP:REQUIRED,meter_reading:FLOAT,passenger_count:INTEGER"
    documents_df = read_raw_table(spark, data_dir, "ride_messages").select(
        "message_id", "payload"
    )
    load_documents(
        documents_df,
        workspace.schema_file(fields),
        workspace.path("output"),
        workspace.path("dead"),
    )
    return workspace.read("output").withColumnRenamed("timestamp", "point_time")


SCHEMA_ENFORCED_LOAD_SQL = f"""
SELECT doc ->> 'ride_id' AS ride_id, {ZONED_TIME_SQL} AS point_time,
       (doc ->> 'meter_reading')::DOUBLE AS meter_reading,
       (doc ->> 'passenger_count')::BIGINT AS passenger_count
FROM (SELECT doc, doc ->> 'timestamp' AS zoned FROM ({RIDE_DOCUMENTS_SQL}))
WHERE json_type(doc, 'ride_id') = 'VARCHAR' AND point_time IS NOT NULL
  AND coalesce(json_type(doc, 'meter_reading'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND coalesce(json_type(doc, 'passenger_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
"""


def person_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed and incomplete export lines with their rejection reasons."""
    workspace = Workspace(spark, "people")
    validated_df = validate_export_lines(
        read_raw_table(spark, data_dir, "person_lines")
    )
    write_validated_rows(
        validated_df, workspace.path("output"), "PARQUET", workspace.path("dead")
    )
    return workspace.read("dead").select(*_LINE, "payload", "reason")


PERSON_DEAD_LETTERS_SQL = f"""
SELECT file_id, line_no, line_text AS payload, reason FROM ({PERSON_LINES_SQL}) WHERE reason IS NOT NULL
"""


def tokenize_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the ``person_jobs`` Parquet files with names tokenized, and return it."""
    workspace = Workspace(spark, "tokens")
    convert_files(
        spark,
        workspace.schema_file("person_name:STRING:REQUIRED,job:STRING"),
        table_path(data_dir, "person_jobs"),
        "PARQUET",
        workspace.path("output"),
        "PARQUET",
        workspace.path("dead"),
        session_tokenizer(spark, "person_name"),
    )
    return workspace.read("output")


def tokenize_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines from batches that failed tokenization because of a malformed SSN."""
    workspace = _tokenize_in_batches(spark, data_dir)
    return _filter_tokenizer_failures(workspace.read("dead")).select(
        *_LINE, "record.*", "error_message"
    )


TOKENIZE_FAILED_BATCHES_SQL = f"""
SELECT file_id, line_no, ssn, firstname, lastname, 'bad ssn' AS error_message
FROM ({BATCHED_LINES_SQL}) WHERE batch_fails
"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed batches one line at a time and return the outcome for each valid line."""
    workspace = _tokenize_in_batches(spark, data_dir)
    dead_letter_path, output_path, remaining_path = map(
        workspace.path, ("dead", "output", "remaining")
    )
    replay_dead_letters(
        spark,
        dead_letter_path,
        output_path,
        "PARQUET",
        remaining_path,
        _strict_ssn_tokenizer(spark),
        _LINE,
    )
    result_dfs = {
        "output": workspace.read("output"),
        "failed": _filter_tokenizer_failures(workspace.read("dead")),
        "dead": _filter_tokenizer_failures(workspace.read("remaining")),
    }
    combined_df = union_labelled(
        {name: df.select(*_LINE) for name, df in result_dfs.items()}, "place"
    )
    in_output, failed_first_run = (
        F.bool_or(F.col("place") == name) for name in ("output", "failed")
    )
    outcome = (
        F.when(~in_output, "dead")
        .when(failed_first_run, "recovered")
        .otherwise("first_run")
    )
    return combined_df.groupBy(*_LINE).agg(outcome.alias("outcome"))


DEAD_LETTER_REPLAY_SQL = f"""
SELECT file_id, line_no,
       CASE WHEN is_bad THEN 'dead' WHEN batch_fails THEN 'recovered' ELSE 'first_run' END AS outcome
FROM ({BATCHED_LINES_SQL})
"""


def _strict_ssn_tokenizer(spark: SparkSession) -> Tokenizer:
    tokenizer = session_tokenizer(spark, "ssn")

    def validate_and_tokenize(request: dict) -> dict:
        if not all(
            _WELL_FORMED_SSN.fullmatch(record["ssn"]) for record in request["data"]
        ):
            raise ValueError("bad ssn")
        return tokenizer(request)

    return validate_and_tokenize


def _tokenize_in_batches(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark, "batches")
    tokenizer = _strict_ssn_tokenizer(spark)
    validated_df = validate_export_lines(
        read_raw_table(spark, data_dir, "person_lines")
    )
    write_validated_rows(
        validated_df,
        workspace.path("output"),
        "PARQUET",
        workspace.path("dead"),
        tokenizer,
        batch_by=line_batch_keys(),
        keep=_LINE,
    )
    return workspace


def _filter_tokenizer_failures(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.filter(F.col("reason") == TOKENIZER_FAILED)
