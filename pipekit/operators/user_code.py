"""Operators that run user-defined Python code, for logic that cannot be written as column expressions.

Rows are passed to Python in Arrow batches, so nullable 64-bit integers keep their precision. Spark retries
failed tasks, so user code must be idempotent. Select only the required columns first, because Spark
cannot prune the ones the code does not read. All operators except ``generate_outputs`` support streaming.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import Any, NamedTuple, TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from pipekit.functions.columns import ColumnOrName, as_type
from pipekit.operators.routing import MAIN_TAG, write_by_tag
from pipekit.operators.side_inputs import SideTable

OUTPUT_BATCH_ROWS = 10_000

Bundle = TypeVar("Bundle")


class LifecycleHooks:
    """Lifecycle hooks for a step that manages an expensive resource, such as a connection or a model.

    Each task gets its own copy. ``setup`` runs before its first row and ``teardown`` after its last,
    even if processing fails. ``start_bundle`` and ``finish_bundle`` run around each bundle (Arrow batch).
    """

    def setup(self) -> None:
        """Acquire the step's resources."""

    def start_bundle(self) -> None:
        """Prepare for a bundle of rows."""

    def finish_bundle(self) -> None:
        """Flush any work buffered during the bundle."""

    def teardown(self) -> None:
        """Release the resources acquired in ``setup``."""


class BundleStep(LifecycleHooks):
    """A step that maps each value of a single column to one result."""

    def process(self, values: pa.Array) -> pa.Array | Sequence:
        """Return one result for each value in the bundle."""
        raise NotImplementedError


class TaggedRow(NamedTuple):
    """A row routed to the side output ``tag`` instead of the main output."""

    tag: str
    row: Sequence


class RowStep(LifecycleHooks):
    """A step that maps each input row to zero or more output rows."""

    def process(
        self, row: dict, **kwargs: Any
    ) -> Iterable[Sequence | TaggedRow] | None:
        """Yield the output tuples for one input row."""
        raise NotImplementedError


Generator = RowStep | Callable[..., Iterable[Sequence | TaggedRow] | None]


def apply_step(
    step: BundleStep, column: ColumnOrName, return_type: DataType | str
) -> Column:
    """Apply ``step`` to ``column`` as an Arrow UDF. No other column is sent to Python."""
    arrow_type = to_arrow_type(as_type(return_type))

    def run(bundles: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_hooks(
            step, bundles, lambda values: [pa.array(step.process(values), arrow_type)]
        )

    return F.arrow_udf(run, return_type)(column)


def apply_function(
    func: Callable[..., Any], return_type: DataType | str, *columns: ColumnOrName
) -> Column:
    """Apply ``func`` to ``columns`` row by row. The result is null if any input is null."""
    arrow_type = to_arrow_type(as_type(return_type))

    def run(*arrays: pa.Array) -> pa.Array:
        row_args = zip(*(array.to_pylist() for array in arrays))
        return pa.array(
            [None if None in args else func(*args) for args in row_args], arrow_type
        )

    return F.arrow_udf(run, return_type)(*columns)


def generate_rows(
    df: DataFrame,
    generator: Generator,
    schema: StructType | str,
    kwargs: Mapping[str, Any] | None = None,
    tags: Sequence[str] = (),
) -> DataFrame:
    """Flat-map each row to the tuples yielded by ``generator(row, **kwargs)``.

    The row is passed as a dictionary. Output is emitted incrementally in batches.

    :param generator: a function, or a ``RowStep`` if lifecycle hooks are needed.
    :param kwargs: keyword arguments for the generator. Each ``SideTable`` is eagerly loaded once and broadcast.
    :param tags: the tags allowed on a ``TaggedRow``. If non-empty, the result has a leading
        ``tag`` column, which is ``main`` for untagged rows.
    """
    if MAIN_TAG in tags:
        raise ValueError(f"The tag {MAIN_TAG!r} is reserved for untagged rows")
    schema = (
        StructType([StructField("tag", StringType()), *as_type(schema)])
        if tags
        else as_type(schema)
    )
    arrow_schema = to_arrow_schema(schema)
    broadcast = df.sparkSession.sparkContext.broadcast
    task_kwargs = {
        k: broadcast(v.load()) if isinstance(v, SideTable) else v
        for k, v in (kwargs or {}).items()
    }
    hooks, process = (
        (generator, generator.process)
        if isinstance(generator, RowStep)
        else (LifecycleHooks(), generator)
    )

    def prepend_tag(output: Sequence | TaggedRow) -> Sequence:
        if not isinstance(output, TaggedRow):
            return (MAIN_TAG, *output) if tags else output
        if output.tag not in tags:
            raise ValueError(f"The tag {output.tag!r} is not among {list(tags)}")
        return output.tag, *output.row

    def process_partition(
        bundles: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        process_row = partial(
            process,
            **{
                k: v.value if isinstance(v, Broadcast) else v
                for k, v in task_kwargs.items()
            },
        )

        def process_bundle(bundle: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            outputs = (
                output
                for row in bundle.to_pylist()
                for output in process_row(row) or ()
            )
            return as_batches(map(prepend_tag, outputs), arrow_schema)

        return _with_hooks(hooks, bundles, process_bundle)

    return df.mapInArrow(process_partition, schema)


def generate_outputs(
    df: DataFrame,
    generator: Generator,
    schema: StructType | str,
    tags: Sequence[str],
    folder: str,
    kwargs: Mapping[str, Any] | None = None,
) -> dict[str, DataFrame]:
    """Run ``generate_rows`` once, write the result to ``folder`` and return a DataFrame per tag, plus ``main``."""
    if not tags:
        raise ValueError("Separate outputs need at least one tag")
    return write_by_tag(
        generate_rows(df, generator, schema, kwargs, tags), [MAIN_TAG, *tags], folder
    )


def as_batches(rows: Iterable[Sequence], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow batches of at most ``OUTPUT_BATCH_ROWS`` rows."""
    for chunk in batched(rows, OUTPUT_BATCH_ROWS):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk, strict=True)], schema=schema
        )


def _with_hooks(
    hooks: LifecycleHooks,
    bundles: Iterator[Bundle],
    process: Callable[[Bundle], Iterable],
) -> Iterator:
    hooks.setup()
    try:
        for bundle in bundles:
            hooks.start_bundle()
            yield from process(bundle)
            hooks.finish_bundle()
    finally:
        hooks.teardown()
