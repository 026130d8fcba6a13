"""Split one input into multiple outputs, and union multiple inputs.

Outputs are lazy DataFrames, so each scans only the rows and columns it needs, and none of these
operators shuffles. If the input is expensive to compute, ``write_tagged`` writes all outputs in one pass.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName
from pipekit.functions.numbers import deterministic_uniform

MAIN_TAG = "main"


class PartitionedOutputs(NamedTuple):
    """One output per index, plus the rows whose index is null."""

    outputs: list[DataFrame]
    set_aside: DataFrame


class TrainTestSplit(NamedTuple):
    """Test and training sets that together contain every input row exactly once."""

    test: DataFrame
    train: DataFrame


def branch(
    df: DataFrame, branches: Mapping[str, Sequence[ColumnOrName]]
) -> dict[str, DataFrame]:
    """Return one DataFrame per named branch, selecting that branch's columns from all rows."""
    return {name: df.select(*columns) for name, columns in branches.items()}


def partition_by_index(
    df: DataFrame, index: Column, n_outputs: int
) -> PartitionedOutputs:
    """Route each row to the output given by ``index``. An out-of-range index fails the job."""
    if n_outputs < 1:
        raise ValueError(f"There must be at least one output, got {n_outputs}")
    error_message = F.format_string(
        f"Output index %s is outside 0 to {n_outputs - 1}", index
    )
    validated_index = F.when(
        ~index.isin(*range(n_outputs)), F.raise_error(error_message)
    ).otherwise(index)
    outputs = [df.filter(validated_index == i) for i in range(n_outputs)]
    return PartitionedOutputs(outputs, df.filter(index.isNull()))


def in_training_set(
    id_cols: Sequence[ColumnOrName], train_fraction: float = 0.9, seed: int = 0
) -> Column:
    """Return a predicate that samples training rows independently, based only on ``seed`` and ``id_cols``."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training share must be between 0 and 1, got {train_fraction}"
        )
    return deterministic_uniform(seed, "training set", *id_cols) < train_fraction


def split_train_test(
    df: DataFrame,
    id_cols: Sequence[ColumnOrName],
    train_fraction: float = 0.9,
    seed: int = 0,
) -> TrainTestSplit:
    """Return a random train/test split that is unaffected by row order, partitioning and task retries."""
    is_train = in_training_set(id_cols, train_fraction, seed)
    return TrainTestSplit(test=df.filter(~is_train), train=df.filter(is_train))


def tagged_outputs(
    df: DataFrame, conditions: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Return one output per tag, filtered by its condition, plus a ``main`` output with all rows."""
    return {
        tag: df.filter(condition)
        for tag, condition in _with_main_tag(conditions).items()
    }


def write_tagged(
    df: DataFrame, conditions: Mapping[str, Column], folder: str
) -> dict[str, DataFrame]:
    """Like ``tagged_outputs``, but scan ``df`` once and write each output to a ``tag=NAME`` partition."""
    conditions = _with_main_tag(conditions)
    matched_tags = F.array_compact(
        F.array(*(F.when(condition, tag) for tag, condition in conditions.items()))
    )
    return write_by_tag(
        df.select("*", F.explode(matched_tags).alias("tag")), conditions, folder
    )


def write_by_tag(
    tagged_df: DataFrame, tags: Iterable[str], folder: str
) -> dict[str, DataFrame]:
    """Write Parquet partitioned by ``tag`` in one pass. Return a DataFrame for each of ``tags``, even if empty."""
    tagged_df.write.partitionBy("tag").parquet(folder)
    stored_df = tagged_df.sparkSession.read.schema(tagged_df.schema).parquet(folder)
    return {tag: stored_df.filter(F.col("tag") == tag).drop("tag") for tag in tags}


def union_all(inputs: Iterable[DataFrame]) -> DataFrame:
    """Union all inputs by column name, without deduplicating."""
    return reduce(DataFrame.unionByName, inputs)


def union_labelled(inputs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_all``, but prepend a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in inputs.items()
    )


def _with_main_tag(conditions: Mapping[str, Column]) -> dict[str, Column]:
    if MAIN_TAG in conditions:
        raise ValueError(
            f"The tag {MAIN_TAG!r} is reserved for the output that holds every row"
        )
    return {MAIN_TAG: F.lit(True), **conditions}
