"""Group large numbers of small records by a hash key, without the overhead of one Spark row per record.

A *bundle* is a materialized row with a few megabytes of records, a unique ``bundle`` id and a count, ``n_keys``.
Each bundle pre-aggregates its records by key into *requests*. Spark shuffles these to the key's bucket, packed into
one row per bundle and bucket, and shuffles the *responses* back. As in a partial aggregation, this limits skew:
a hot key adds only a few records per bundle to its bucket.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipekit.llm import arrays
from pipekit.llm.corpus import Stage, staging
from pipekit.session import session_settings, shuffle_partitions

BUNDLE_BYTES = 2**22

_MESSAGE_SCHEMA = "address bigint, sender bigint, records binary"
_KEYS_PER_BUCKET = 2**18
_MIN_BUCKETS_PER_TASK = 4
_LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BUNDLE_BYTES),
}


def exchange_by_key(
    bundles_df: DataFrame,
    build_requests: Callable[[pa.RecordBatch], np.ndarray],
    handle_requests: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    handle_responses: Callable[[pa.RecordBatch, pa.Array], Iterator[pa.RecordBatch]],
    schema: str,
    stage: Stage,
) -> DataFrame:
    """Exchange per-key data between materialized bundles, and return the staged output rows of every bundle.

    :param build_requests: returns a bundle's requests, sorted by ``key``, a uniformly distributed uint64 hash.
    :param handle_requests: takes a bucket's packed requests, one row per bundle. Returns the responses and the
        index of the input row that each belongs to.
    :param handle_responses: takes a bundle and its packed responses, and yields output batches. Bundles with no
        responses are skipped.
    """
    spark = bundles_df.sparkSession
    n_keys = bundles_df.agg(F.sum("n_keys")).first()[0] or 0
    n_buckets = max(
        n_keys // _KEYS_PER_BUCKET, _MIN_BUCKETS_PER_TASK * shuffle_partitions(spark)
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _iter_single_row_batches(batches):
            requests = build_requests(bundle)
            yield _build_messages(
                requests, (requests["key"] >> 32) * n_buckets >> 32, bundle["bundle"][0]
            )

    def emit_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, ["address"], 1):
            for start, end in pairwise(
                arrays.run_bounds(batch["address"].to_numpy()).tolist()
            ):
                responses, rows = handle_requests(batch["records"][start:end])
                order = np.argsort(rows)
                senders = batch["sender"][start:end].to_numpy()
                yield _build_messages(
                    responses.take(order), senders[rows[order]], batch["address"][start]
                )

    def emit_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _iter_single_row_batches(batches):
            yield from handle_responses(bundle, bundle["answers"].flatten())

    with session_settings(spark, _LARGE_ROW_SETTINGS), staging(spark) as stage_temp:
        requests_df = (
            bundles_df.mapInArrow(emit_requests, _MESSAGE_SCHEMA)
            .repartition("address")
            .sortWithinPartitions("address")
        )
        responses_df = stage_temp(
            requests_df.mapInArrow(emit_responses, _MESSAGE_SCHEMA)
        ).withColumnRenamed("address", "bundle")
        grouped_df = (
            responses_df.repartition("bundle")
            .groupBy("bundle")
            .agg(F.collect_list("records").alias("answers"))
        )
        return stage(
            bundles_df.join(grouped_df.hint("shuffle_hash"), "bundle").mapInArrow(
                emit_results, schema
            )
        )


def build_records(layout: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array with dtype ``layout`` from one array per field."""
    result = np.empty(len(fields[0]), layout)
    for name, values in zip(layout.names, fields, strict=True):
        result[name] = values
    return result


def unpack_records(packed: pa.Array, layout: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into a structured array and its row bounds."""
    data, bounds = arrays.to_byte_buffer(packed)
    return np.frombuffer(data, layout), bounds // layout.itemsize


def _build_messages(
    records: np.ndarray, addresses: np.ndarray, sender: pa.Scalar
) -> pa.RecordBatch:
    bounds = arrays.run_bounds(addresses)
    headers = {
        "address": addresses[bounds[:-1]].astype(np.int64),
        "sender": pa.repeat(sender, len(bounds) - 1),
    }
    return pa.record_batch(
        {**headers, "records": arrays.to_binary_array(records, bounds)}
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[row : row + 1] for row in range(len(batch)))
