"""User-defined mergeable aggregates over streaming windows. The same ``Combiner`` also works in batch jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pipekit.functions.columns import ColumnOrName, as_column
from pipekit.functions.time import window_start
from pipekit.operators.combiners import (
    ACCUMULATOR,
    Combiner,
    accumulate,
    finish,
    merge_accumulators,
)
from pipekit.sources.upserts import UpsertTable
from pipekit.streaming.run import Batch, StreamRun
from pipekit.streaming.sinks import to_upsert_table


def combine_windows(
    run: StreamRun,
    name: str,
    df: DataFrame,
    time: ColumnOrName,
    window_seconds: float,
    keys: Sequence[str],
    value: ColumnOrName,
    combiner: Combiner,
    folder: str,
) -> None:
    """Start a query that maintains one accumulator per tumbling window and key in ``folder``.

    Each task pre-aggregates its rows, so only accumulators are shuffled and stored. Late rows are always
    included, and replayed micro-batches are not merged again. Rows with a null event time are skipped.
    """
    windowed_df = df.filter(as_column(time).isNotNull()).withColumn(
        "window_start", window_start(time, window_seconds)
    )
    upsert = to_upsert_table(
        _get_accumulator_table(
            run.spark, folder, combiner, df.select(*keys).schema.toDDL()
        )
    )

    def upsert_accumulators(batch: Batch) -> None:
        upsert(
            batch.with_rows(
                accumulate(batch.rows, ["window_start", *keys], "_value", combiner)
            )
        )

    run.start(
        name,
        windowed_df.select("window_start", *keys, as_column(value).alias("_value")),
        upsert_accumulators,
    )


def read_combined_windows(
    spark: SparkSession,
    folder: str,
    combiner: Combiner,
    result_schema: str,
    key_schema: str = "",
) -> DataFrame:
    """Read the current results of a ``combine_windows`` query, which may still be running.

    :param result_schema: the name and type of the result column, such as ``"mean double"``.
    :param key_schema: the names and types of the key columns, if any.
    """
    return finish(
        _get_accumulator_table(spark, folder, combiner, key_schema).read(),
        combiner,
        result_schema,
    )


def _get_accumulator_table(
    spark: SparkSession, folder: str, combiner: Combiner, key_schema: str
) -> UpsertTable:
    schema = ", ".join(
        filter(
            None, ["window_start timestamp_ntz", key_schema, f"{ACCUMULATOR} binary"]
        )
    )
    return UpsertTable(
        spark, folder, schema, partial(merge_accumulators, combiner=combiner)
    )
