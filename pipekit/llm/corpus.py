"""Shared DataFrame helpers for deduplicating by document id, joining results back to documents, and staging."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipekit.session import session_settings
from pipekit.sources.storage import (
    materialize,
    scratch_folder,
    get_shared_folder,
    generate_unique_name,
)

# A step's shuffle files are never read after its result is materialized, so clean them up immediately.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Stage = Callable[[DataFrame], DataFrame]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_valid_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for documents with a non-null id, replacing null text with an empty string."""
    valid_df = documents.filter(F.isnotnull("doc_id"))
    return valid_df.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, plus all rows with a null id.

    Among duplicates, keep the longest text in bytes, breaking ties by ascending text. If there are
    no duplicates, this costs only a scan of the ids.
    """
    valid_df = documents.filter(F.isnotnull("doc_id"))
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    rank_col = generate_unique_name("place")
    window_spec = Window.partitionBy("doc_id").orderBy(
        F.octet_length("text").desc(), "text"
    )
    deduplicated_df = valid_df.withColumn(
        rank_col, F.row_number().over(window_spec)
    ).filter(F.col(rank_col) == 1)
    return deduplicated_df.drop(rank_col).union(documents.filter(F.isnull("doc_id")))


def resolve_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``: the maximum of its valid (0 or 1) values in ``label_col``."""
    valid_df = labels_df.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def join_findings(
    documents: DataFrame,
    findings_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``findings_df`` to the documents and add the columns returned by ``build_columns``.

    ``findings_df`` must have at most one row per ``doc_id``. To avoid column name collisions, that row
    is passed to ``build_columns`` as a struct, which is null for unmatched documents.
    """
    join_key = generate_unique_name("key")
    struct_col = generate_unique_name("found")
    lookup_df = findings_df.select(
        F.col("doc_id").alias(join_key), F.struct("*").alias(struct_col)
    )
    # A shuffle hash join avoids sorting the texts. Null ids bypass the join, as they would skew one partition.
    joined_df = documents.filter(F.isnotnull("doc_id")).join(
        lookup_df.hint("shuffle_hash"), F.col("doc_id") == F.col(join_key), "left"
    )
    null_id_df = documents.filter(F.isnull("doc_id")).withColumns(
        {join_key: F.lit(None), struct_col: F.lit(None)}
    )
    return (
        joined_df.union(null_id_df)
        .withColumns(dict(build_columns(F.col(struct_col))))
        .drop(join_key, struct_col)
    )


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly materialize ``df`` to shared storage so that it survives executor loss."""
    with session_settings(df.sparkSession, STEP_SETTINGS):
        return materialize(df, folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``store`` whose results are deleted when the context exits."""
    with scratch_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda df: store(df, f"{folder}/{generate_unique_name('step')}")
