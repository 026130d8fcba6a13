"""Tokenize, clean and count the words in a ``line_text`` column."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipekit.functions.text import decode_utf8, sanitize, split_on_space, words
from pipekit.operators.ranking import top_n
from pipekit.operators.user_code import BundleStep, RowStep, apply_step


class UpperCase(BundleStep):
    """Uppercase text using full Unicode case mapping, which can expand one character into several."""

    def process(self, values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        distinct_values = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array([text.upper() for text in distinct_values], values.type).take(
            encoded.indices
        )


class WordIndexer(RowStep):
    """Yield each word in a line with its 1-based code point offset."""

    SCHEMA = "file_id bigint, line_no bigint, start_at bigint, word string"

    def setup(self) -> None:
        # Python's \w matches Unicode letters, Unicode numbers and the underscore.
        self._matcher = re.compile(r"[\w']+")

    def process(self, row: dict) -> Iterator[tuple]:
        for match in self._matcher.finditer(row["line_text"] or ""):
            yield row["file_id"], row["line_no"], match.start() + 1, match[0]


def count_words(lines_df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` (case-sensitive)."""
    words_df = lines_df.select(F.explode(words("line_text")).alias("word"))
    return words_df.groupBy("word").agg(F.count("*").alias("occurrences"))


def clean_tokens(
    lines_df: DataFrame, step: BundleStep, output_col: str, *keep_cols: str
) -> DataFrame:
    """Explode lines into one row per space-separated token, including empty tokens.

    Each row contains ``keep_cols``, a 1-based ``token_no``, the ``sanitized`` token, and the result of
    applying ``step`` to that token in ``output_col``.
    """
    df = lines_df.select(
        *keep_cols,
        F.posexplode(split_on_space(sanitize("line_text"))).alias("place", "sanitized")
    )
    token_no = (F.col("place").cast("bigint") + 1).alias("token_no")
    return df.select(
        *keep_cols,
        token_no,
        "sanitized",
        apply_step(step, "sanitized", "string").alias(output_col)
    )


def top_tokens(lines_df: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent non-empty sanitized tokens per group, with their share of the group total."""
    tokens_df = lines_df.select(
        group_col, F.explode(split_on_space(sanitize("line_text"))).alias("word")
    )
    counts_df = (
        tokens_df.filter(F.col("word") != "")
        .groupBy(group_col, "word")
        .agg(F.count("*").alias("occurrences"))
    )
    totals_df = counts_df.groupBy(F.col(group_col).alias("_group")).agg(
        F.sum("occurrences").alias("_total")
    )
    top_df = top_n(counts_df, [group_col], [F.desc("occurrences"), "word"], n)
    share = (F.col("occurrences") / F.col("_total")).alias("share")
    return top_df.join(totals_df, F.col(group_col).eqNullSafe(F.col("_group"))).select(
        group_col, "place", "word", "occurrences", share
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode ``payload`` into ``message_text`` (null for invalid UTF-8) and add an ``is_valid`` flag."""
    decoded_df = messages_df.withColumn("message_text", decode_utf8("payload"))
    return decoded_df.withColumn("is_valid", F.isnotnull("message_text"))
