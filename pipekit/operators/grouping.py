"""Aggregate each group's values into an array or a concatenated string.

The result stores a whole group in one row, so it must fit Spark's 2 GB row limit. The work before the
final aggregation is distributed: duplicates are shuffled as counts, and strings are concatenated in chunks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.numbers import floor_div
from pipekit.operators.routing import union_labelled

LINES_PER_CHUNK = 4_096


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's values into the array ``output_col``, sorted ascending with nulls first."""
    return cogroup({output_col: df.select(*keys, value_col)}, keys)


def cogroup(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key in any input, with a sorted array column named after each input.

    Each array contains the input's non-key column, or a struct if there are several. Duplicates and nulls
    are preserved, null keys form a group, and a key missing from an input yields an empty array.
    """
    value_dfs = {
        name: df.select(*keys, _value_column(df, keys).alias(name))
        for name, df in inputs.items()
    }
    typed_nulls = {
        name: F.lit(None).cast(df.schema[name].dataType)
        for name, df in value_dfs.items()
    }
    aligned = {
        name: df.withColumns(
            {other: null for other, null in typed_nulls.items() if other != name}
        )
        for name, df in value_dfs.items()
    }
    counts_df = (
        union_labelled(aligned, "_input")
        .groupBy(*keys, "_input", *inputs)
        .agg(F.count("*").alias("_copies"))
    )
    return counts_df.groupBy(*keys).agg(
        *(_expand_value_counts(name).alias(name) for name in inputs)
    )


def concat_text_chunks(
    df: DataFrame, keys: Sequence[str], text_col: str, order_col: str, separator: str
) -> DataFrame:
    """Like ``concat_texts``, but return one row per ``chunk`` of ``order_col`` to support groups of any size."""
    chunked_df = df.filter(F.isnotnull(text_col)).withColumn(
        "chunk", floor_div(order_col, LINES_PER_CHUNK)
    )
    return chunked_df.groupBy(*keys, "chunk").agg(
        F.count("*").alias("n_texts"),
        _concat_in_order(text_col, order_col, separator).alias("joined_text"),
    )


def concat_texts(
    df: DataFrame, keys: Sequence[str], text_col: str, order_col: str, separator: str
) -> DataFrame:
    """Concatenate each key's non-null strings into ``joined_text``, with their count in ``n_texts``.

    :param order_col: an integer column to sort by, ascending, such as a line number. Ties are broken by text.
    """
    return _concat_chunks(
        concat_text_chunks(df, keys, text_col, order_col, separator), keys, separator
    )


def concat_distinct_text_chunks(
    df: DataFrame, keys: Sequence[str], text_col: str, separator: str
) -> DataFrame:
    """Like ``concat_distinct_texts``, but return one row per ``chunk``, an ascending range of a key's strings."""
    distinct_df = df.select(*keys, text_col).dropna(subset=text_col).distinct()
    chunked_df = distinct_df.repartitionByRange(*keys, text_col).withColumn(
        "chunk", F.spark_partition_id()
    )
    joined_text = F.array_join(F.sort_array(F.collect_list(text_col)), separator)
    return chunked_df.groupBy(*keys, "chunk").agg(
        F.count("*").alias("n_texts"), joined_text.alias("joined_text")
    )


def concat_distinct_texts(
    df: DataFrame, keys: Sequence[str], text_col: str, separator: str
) -> DataFrame:
    """Concatenate each key's distinct strings into ``joined_text``, with their count in ``n_texts``.

    Strings are sorted by code point. With no keys, the result is always one row, which has an empty
    string if there is nothing to concatenate.
    """
    return _concat_chunks(
        concat_distinct_text_chunks(df, keys, text_col, separator), keys, separator
    )


def _concat_chunks(
    chunks_df: DataFrame, keys: Sequence[str], separator: str
) -> DataFrame:
    return chunks_df.groupBy(*keys).agg(
        F.coalesce(F.sum("n_texts"), F.lit(0)).alias("n_texts"),
        _concat_in_order("joined_text", "chunk", separator).alias("joined_text"),
    )


def _value_column(df: DataFrame, keys: Sequence[str]) -> Column:
    value_cols = [name for name in df.columns if name not in keys]
    return F.col(value_cols[0]) if len(value_cols) == 1 else F.struct(*value_cols)


def _expand_value_counts(input_name: str) -> Column:
    value_count = F.struct(
        F.col(input_name).alias("value"), F.col("_copies").cast("int").alias("copies")
    )
    value_counts = F.sort_array(
        F.collect_list(F.when(F.col("_input") == input_name, value_count))
    )
    return F.flatten(
        F.transform(
            value_counts, lambda entry: F.array_repeat(entry["value"], entry["copies"])
        )
    )


def _concat_in_order(text_col: str, order_col: str, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], separator
    )
