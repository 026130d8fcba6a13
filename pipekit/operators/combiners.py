"""User-defined aggregates with partial and final phases, like Spark's built-in aggregates.

A pandas aggregate would shuffle all rows for a key to one task. Here each task pre-aggregates its own
partition into accumulators, and only those are shuffled and merged.
"""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pipekit.functions.columns import ColumnOrName, as_column, as_type
from pipekit.operators.user_code import apply_function, as_batches

ACCUMULATOR = "_accumulator"
MAX_OPEN_ACCUMULATORS = 100_000

_MERGE_BATCH_SIZE = 1_000


class Combiner(ABC):
    """A mergeable aggregate. An accumulator can be any picklable Python value."""

    @abstractmethod
    def start(self) -> Any:
        """Create an empty accumulator."""

    @abstractmethod
    def add(self, accumulator: Any, value: Any) -> Any:
        """Add a value, which is never null, and return the updated accumulator."""

    @abstractmethod
    def merge(self, accumulators: Sequence) -> Any:
        """Merge accumulators into one. The result must not depend on their order."""

    @abstractmethod
    def finish(self, accumulator: Any) -> Any:
        """Extract the final result from an accumulator."""

    def add_all(self, accumulator: Any, values: list) -> Any:
        """Add values one at a time. Override this if a faster batch implementation is available."""
        return reduce(self.add, values, accumulator)


@dataclass(frozen=True)
class Reducer(Combiner):
    """A combiner that wraps a function over a list of values, such as ``max``.

    The function is reapplied to its partial results, so it must be associative and commutative; a
    mean does not qualify, and needs a custom ``Combiner``. A group with no values returns null.
    """

    function: Callable[[list], Any]

    def start(self) -> list:
        return []

    def add(self, accumulator: list, value: Any) -> list:
        return self.add_all(accumulator, [value])

    def add_all(self, accumulator: list, values: list) -> list:
        return [self.function(accumulator + values)] if values else accumulator

    def merge(self, accumulators: Sequence[list]) -> list:
        return self.add_all(
            [], [result for accumulator in accumulators for result in accumulator]
        )

    def finish(self, accumulator: list) -> Any:
        return accumulator[0] if accumulator else None


def combine(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    combiner: Combiner,
    result_schema: str,
    max_open_accumulators: int = MAX_OPEN_ACCUMULATORS,
) -> DataFrame:
    """Aggregate the non-null values for each key. With no keys, always return exactly one row.

    :param keys: grouping columns of primitive types; to aggregate per window, assign windows first.
    :param result_schema: the name and type of the result column, such as ``"mean double"``.
    :param max_open_accumulators: the number of keys a task buffers before it flushes their accumulators.
    """
    return _merge_by_key(
        accumulate(df, keys, value, combiner, max_open_accumulators),
        combiner,
        combiner.finish,
        result_schema,
    )


def accumulate(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    combiner: Combiner,
    max_open_accumulators: int = MAX_OPEN_ACCUMULATORS,
) -> DataFrame:
    """Partially aggregate each partition without a shuffle, returning the keys and their pickled ``ACCUMULATOR``."""
    schema = df.select(*keys).schema.toNullable().add(ACCUMULATOR, BinaryType())
    pre_aggregate = partial(
        _accumulate_partition, combiner, list(keys), max_open_accumulators
    )
    return _map_rows(
        df.select(*keys, as_column(value).alias("_value")), pre_aggregate, schema
    )


def merge_accumulators(partials: DataFrame, combiner: Combiner) -> DataFrame:
    """Reduce the results of ``accumulate`` to one accumulator per key, which can be stored and merged again."""
    return _merge_by_key(partials, combiner, pickle.dumps, f"{ACCUMULATOR} binary")


def finish(merged: DataFrame, combiner: Combiner, result_schema: str) -> DataFrame:
    """Replace each key's merged accumulator with the result column defined by ``result_schema``."""
    [field] = as_type(result_schema)
    result_col = apply_function(
        lambda pickled: combiner.finish(pickle.loads(pickled)),
        field.dataType,
        ACCUMULATOR,
    )
    return merged.withColumn(field.name, result_col).drop(ACCUMULATOR)


def _merge_by_key(
    partials: DataFrame,
    combiner: Combiner,
    conclude: Callable[[Any], Any],
    result_schema: str,
) -> DataFrame:
    key_schema = partials.drop(ACCUMULATOR).schema
    if key_schema.names:
        shuffled = partials.repartition(*key_schema.names).sortWithinPartitions(
            *key_schema.names
        )
    else:
        empty_partial = partials.sparkSession.range(0, 1, 1, 1).select(
            F.lit(pickle.dumps(combiner.start()))
        )
        shuffled = partials.union(empty_partial).repartition(1)
    return _map_rows(
        shuffled,
        partial(_merge, combiner, conclude),
        StructType([*key_schema, *as_type(result_schema)]),
    )


def _map_rows(df: DataFrame, function: Callable, schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: as_batches(function(batches), arrow_schema), schema
    )


def _accumulate_partition(
    combiner: Combiner,
    keys: list[str],
    most_open: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    accumulators = {}

    def flush() -> Iterator[tuple]:
        yield from (
            (*key, pickle.dumps(accumulator))
            for key, accumulator in accumulators.items()
        )
        accumulators.clear()

    for batch in batches:
        for key, values in _values_by_key(batch, keys):
            accumulator = accumulators[key] if key in accumulators else combiner.start()
            accumulators[key] = combiner.add_all(
                accumulator, [v for v in values if v is not None]
            )
        if len(accumulators) >= most_open:
            yield from flush()
    yield from flush()


def _values_by_key(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, list]]:
    if not keys:
        return iter([((), batch["_value"].to_pylist())])
    groups = (
        pa.table(batch)
        .group_by(keys, use_threads=False)
        .aggregate([("_value", "list")])
    )
    return zip(
        zip(*(groups[key].to_pylist() for key in keys)),
        groups["_value_list"].to_pylist(),
    )


def _merge(
    combiner: Combiner,
    conclude: Callable[[Any], Any],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    partials = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    for _, group in groupby(partials, key=lambda row: _normalize_key(row[:-1])):
        merged = combiner.start()
        for chunk in batched(group, _MERGE_BATCH_SIZE):
            merged = combiner.merge([merged, *(pickle.loads(row[-1]) for row in chunk)])
        yield *chunk[0][:-1], conclude(merged)


def _normalize_key(key: tuple) -> list:
    """Replace NaN with a sentinel so that NaN grouping keys compare equal."""
    return [part if part == part else "NaN" for part in key]
