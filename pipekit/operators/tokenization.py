"""Batch tokenization of sensitive values with a pluggable tokenizer.

A tokenizer is any callable that takes ``{"data": [record, ...]}`` and returns a response of the same
shape, preserving record order. It may call an external service and may raise exceptions.
"""

import hmac
import traceback
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.pandas.types import to_arrow_schema

Tokenizer = Callable[[dict], dict]

BATCH_SIZE = 100
TOKENIZER_FAILED = "tokenizer_failed"

_BATCH = "_batch"
_ERROR_COLUMNS = ("reason", "error_message", "stacktrace")


@dataclass(frozen=True)
class HmacTokenizer:
    """Replaces string fields with their HMAC-SHA-256 digest. Nulls are preserved.

    Tokens are deterministic, so tokenized data can still be joined and counted. Without the
    secret, a token cannot be reversed, even by brute-forcing the input values.
    """

    fields: Sequence[str]
    secret: bytes = field(repr=False)

    def __post_init__(self):
        if not self.secret:
            raise ValueError("The tokenizer needs a secret")

    def __call__(self, request: dict) -> dict:
        return {
            "data": [
                row | {name: self.token(row[name]) for name in self.fields}
                for row in request["data"]
            ]
        }

    def token(self, value: str | None) -> str | None:
        """Return the token for a single value."""
        return (
            None
            if value is None
            else hmac.digest(self.secret, value.encode(), "sha256").hex()
        )


def tokenize(
    validated_df: DataFrame,
    tokenizer: Tokenizer,
    batch_size: int = BATCH_SIZE,
    batch_by: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``tokenizer`` to the valid records and pass rejected rows through unchanged.

    If a call raises or returns an invalid response, every row in that batch is rejected with the reason
    ``tokenizer_failed``, the error message and a ``stacktrace``, and keeps its untokenized record.
    Materialize the result before reusing it, or each action will call the tokenizer again.

    :param batch_by: grouping keys that all rows in a batch must share. Setting this triggers a
        shuffle. By default, batches consist of consecutive rows within a partition.
    """
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one record, got {batch_size}")
    if "stacktrace" not in validated_df.columns:
        validated_df = validated_df.withColumn(
            "stacktrace", F.lit(None).cast(StringType())
        )
    schema = validated_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    if batch_by:
        validated_df = (
            validated_df.withColumn(_BATCH, F.struct(*batch_by))
            .repartition(_BATCH)
            .sortWithinPartitions(_BATCH)
        )

    def process_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _tokenize_partition(arrow_batches, tokenizer, batch_size):
            yield rows.select(arrow_schema.names).cast(arrow_schema)

    return validated_df.mapInArrow(process_partition, schema)


def _tokenize_partition(
    arrow_batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition, buffering the trailing tokenizer batch as it may continue in the next Arrow batch."""
    pending = []
    for arrow_batch in arrow_batches:
        yield arrow_batch.filter(pc.is_valid(arrow_batch["reason"]))
        rows = pa.concat_batches(
            [*pending, arrow_batch.filter(pc.is_null(arrow_batch["reason"]))]
        )
        ready_lengths = _batch_lengths(rows, batch_size)[:-1]
        if ready_lengths:
            yield _tokenize_batches(
                rows[: sum(ready_lengths)], ready_lengths, tokenizer
            )
        pending = [rows[sum(ready_lengths) :]] if len(rows) else []
    for rows in pending:
        yield _tokenize_batches(rows, [len(rows)], tokenizer)


def _batch_lengths(rows: pa.RecordBatch, batch_size: int) -> list[int]:
    group_sizes = [len(rows)]
    if _BATCH in rows.column_names:
        batch_keys = zip(*(column.to_pylist() for column in rows[_BATCH].flatten()))
        group_sizes = [len(list(group)) for _, group in groupby(batch_keys)]
    return [
        min(batch_size, size - offset)
        for size in group_sizes
        for offset in range(0, size, batch_size)
    ]


def _tokenize_batches(
    rows: pa.RecordBatch, lengths: list[int], tokenizer: Tokenizer
) -> pa.RecordBatch:
    """Tokenize consecutive batches of the given lengths. Only ``record`` is converted to Python objects."""
    plaintext = rows["record"]
    field_names = plaintext.type.names
    records = [
        dict(zip(field_names, values))
        for values in zip(*(col.to_pylist() for col in plaintext.flatten()))
    ]
    results, errors, start = [], [], 0
    for length in lengths:
        batch_slice = slice(start, start + length)
        try:
            results.append(
                _validate_response(
                    tokenizer({"data": records[batch_slice]})["data"],
                    length,
                    plaintext.type,
                )
            )
            errors += [(None, None, None)] * length
        except Exception as exc:
            results.append(plaintext[batch_slice])
            errors += [(TOKENIZER_FAILED, str(exc), traceback.format_exc())] * length
        start += length
    error_cols = {
        name: pa.array(values, pa.string())
        for name, values in zip(_ERROR_COLUMNS, zip(*errors))
    }
    return pa.record_batch(
        dict(zip(rows.column_names, rows.columns))
        | error_cols
        | {"record": pa.concat_arrays(results)}
    )


def _validate_response(
    records: list[dict], expected_count: int, record_type: pa.StructType
) -> pa.StructArray:
    if len(records) != expected_count:
        raise ValueError(
            f"The tokenizer answered {expected_count} records with {len(records)}"
        )
    expected_fields = set(record_type.names)
    if not all(expected_fields <= record.keys() for record in records):
        raise ValueError("The tokenizer's reply lacks fields")
    return pa.array(records, record_type)
