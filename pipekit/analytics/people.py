"""Validation of exported person records, and reports on jobs and hobbies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipekit.functions.numbers import floor_div
from pipekit.functions.records import csv_record, json_record
from pipekit.operators.joins import skew_join
from pipekit.operators.ranking import top_n
from pipekit.operators.tokenization import BATCH_SIZE
from pipekit.operators.validation import validate_records
from pipekit.sources.schemas import parse_compact_schema

PERSON_FIELDS = "ssn:STRING:REQUIRED,firstname:STRING:REQUIRED,lastname:STRING"
PERSON_SCHEMA = parse_compact_schema(PERSON_FIELDS)
EXPORT_LINE_SCHEMA = (
    "file_id bigint, line_no bigint, file_format string, line_text string"
)


def validate_export_lines(
    lines: DataFrame, schema: StructType = PERSON_SCHEMA
) -> DataFrame:
    """Parse and validate mixed JSON and CSV export lines, keeping ``file_id``, ``line_no`` and ``payload``.

    Each line is parsed according to its ``file_format``. Any other format is treated as malformed.
    """
    text = F.col("line_text")
    file_format = F.col("file_format")
    parsed_json = json_record(text, schema)
    parsed_csv = csv_record(text, schema)
    record = F.when(file_format == "JSON", parsed_json).when(
        file_format == "CSV", parsed_csv
    )
    return validate_records(
        lines, record, schema, keep=["file_id", "line_no", text.alias("payload")]
    )


def line_batch_keys(batch_size: int = BATCH_SIZE) -> list[Column]:
    """Return deterministic keys that group each file's lines into batches: 1 to ``batch_size``, and so on."""
    return [F.col("file_id"), floor_div(F.col("line_no") - 1, batch_size)]


def rank_hobbies_by_job(jobs: DataFrame, hobbies: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` hobbies per job, with the ``share`` of people in that job who have each hobby."""
    valid_jobs = jobs.select("person_name", "job").filter(
        "person_name IS NOT NULL AND job IS NOT NULL"
    )
    valid_hobbies = hobbies.select("person_name", "hobby").filter(
        "person_name IS NOT NULL AND hobby IS NOT NULL"
    )
    joined = skew_join(valid_jobs, valid_hobbies, ["person_name"], distinct=True)
    counts = joined.groupBy("job", "hobby").agg(F.count("*").alias("n_people"))
    top_hobbies = top_n(counts, ["job"], [F.desc("n_people"), "hobby"], n)
    job_counts = (
        valid_jobs.distinct().groupBy("job").agg(F.count("*").alias("n_holders"))
    )
    share = (F.col("n_people") / F.col("n_holders")).alias("share")
    return top_hobbies.join(job_counts, "job").select(
        "job", "place", "hobby", "n_people", share
    )
