"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless of
column names. Null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.llm.corpus import store
from pipekit.llm.decontamination import flag_contamination
from pipekit.llm.lines import NON_BLANK_PATTERN, remove_duplicate_lines
from pipekit.llm.packing import pack_pieces
from pipekit.llm.queries import (
    tokenize_chunks_with_checksums,
    read_benchmark,
    read_documents,
    read_labels,
)
from pipekit.llm.rules import drop_low_quality
from pipekit.llm.simhash import drop_near_duplicates
from pipekit.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the base quality rules (e.g. empty text) or the per-language thresholds.

    Rows are evaluated independently, so duplicates and rows with a null id are kept if they pass.
    """
    return drop_low_quality(docs, read_labels(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed when the text changes. Rows are deduplicated by id; rows with a null id
    pass through unchanged.
    """
    is_changed = F.col("n_removed") > 0
    cleaned = remove_duplicate_lines(_wrap_rows(docs)).filter(
        ~is_changed | F.col("text").rlike(NON_BLANK_PATTERN)
    )
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each group of SimHash near-duplicates. Blank texts form one group.

    Rows are deduplicated by id; rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Rows are deduplicated by id; rows with a null id are kept.
    """
    return (
        flag_contamination(_wrap_rows(docs), read_benchmark(spark, sf_dir))
        .filter("NOT contaminated")
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and position in a sequence.

    Duplicates and rows with a null id are included. Use ``pipekit.llm.packing.assemble_sequences``
    to convert the result to one padded row per sequence.
    """
    return pack_pieces(tokenize_chunks_with_checksums(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="holds documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument(
        "--save-to", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.save_to)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
