"""Sharded storage of token ids, pre-shuffled into training order.

Documents are tokenized, concatenated in id order and split into fixed-length sequences. A keyed
permutation assigns each sequence a *slot*, and consecutive ranges of slots are written as shards of raw
token ids. The byte offset of slot ``s`` can be computed from ``s`` alone, so a trainer reads the shards
sequentially and can resume at any step without an index or a shuffle buffer.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    to_byte_buffer,
    mix64,
    concat_ranges,
    split_text_batches,
)
from pipekit.llm.corpus import (
    STEP_SETTINGS,
    staging,
    deduplicate_by_doc_id,
    text_or_empty,
)
from pipekit.llm.tokens import BATCH_BYTES, Encoder
from pipekit.operators.joins import lookup_join
from pipekit.operators.ordered import with_preceding_aggregates
from pipekit.session import session_settings
from pipekit.sources.storage import (
    exists,
    make_folder,
    qualify_path,
    read_text_file,
    scratch_folder,
    generate_unique_name,
    write_text_atomic,
)

MANIFEST = "manifest.json"
DOCUMENT_INDEX = "documents"

_FEISTEL_PASSES = 8
_SEQUENCES_PER_READ = 1024
_RUN_SCHEMA = (
    "first_doc_id bigint, doc_tokens array<bigint>, n_tokens bigint, ids binary"
)


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of 0 to ``size - 1``, computed per index without a lookup table.

    A Feistel network permutes the smallest power-of-four domain that covers ``size``. Out-of-range
    results are permuted again until they are in range (cycle walking; Black and Rogaway, 2002).
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._subkeys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * _FEISTEL_PASSES), "<u8"
        )

    def _walk(self, indices: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        results = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        if (results >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} can be permuted")
        half_bits = max(1, -(-(self.size - 1).bit_length() // 2))
        half_mask = np.uint64(2**half_bits - 1)
        while len(pending):
            left = results[pending] >> half_bits
            right = results[pending] & half_mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right ^ subkey) & half_mask)
            results[pending] = right << half_bits | left
            pending = pending[results[pending] >= self.size]
        return results.astype(np.int64)


@dataclass(frozen=True)
class Layout:
    """The metadata needed to read a folder of shards, stored there as its manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    pad_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot. Only the last sequence in document order may be padded."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. All but the last have the same size."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in document order to its slot."""
        return Permutation(self.n_sequences, self.key)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def write_training_order(
    documents: DataFrame,
    encoder: Encoder,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    pad_id: int = 0,
    n_waves: int = 3,
) -> Layout:
    """Write shards and a document index to a new ``folder``, then write the manifest last.

    The same documents and ``key`` produce identical bytes, regardless of input partitioning. Token ids
    use two bytes if the vocabulary fits, otherwise four. A null or empty text encodes to just the end id.
    Rows are deduplicated by ``doc_id``, and rows with a null id come last. Empty input produces no shards.

    :param folder: output path, on a file system that PyArrow can open from every task.
    :param n_waves: number of passes used to write the shards, each of which shuffles only its own token ids.
        More waves use less executor disk, but scan the staged ids more often.
    """
    spark = documents.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    folder = qualify_path(spark, folder)
    dtype = "<u2" if max(encoder.n_ids, pad_id + 1) <= 2**16 else "<u4"
    with staging(spark) as stage:
        runs = stage(_encode_runs(deduplicate_by_doc_id(documents), encoder, dtype))
        n_tokens = runs.agg(F.sum("n_tokens")).first()[0] or 0
        layout = Layout(
            n_tokens, sequence_length, sequences_per_shard, dtype, pad_id, key
        )
        runs_with_offsets = lookup_join(
            runs, stage(_compute_run_offsets(runs)), ["run"]
        )

        make_folder(spark, folder)
        with scratch_folder(spark, folder) as temp_folder, session_settings(
            spark, STEP_SETTINGS
        ):
            _build_document_index(runs_with_offsets).write.parquet(
                f"{folder}/{DOCUMENT_INDEX}"
            )
            wave_size = max(
                -(-layout.n_shards // n_waves), spark.sparkContext.defaultParallelism
            )
            for start in range(0, layout.n_shards, wave_size):
                _write_shards(
                    runs_with_offsets,
                    layout,
                    range(layout.n_shards)[start : start + wave_size],
                    temp_folder,
                    folder,
                )
    write_text_atomic(spark, f"{folder}/{MANIFEST}", json.dumps(asdict(layout)))
    return layout


def read_layout(spark: SparkSession, folder: str) -> Layout:
    """Read the manifest from a folder of shards. A folder without a manifest is incomplete."""
    return Layout(**json.loads(read_text_file(spark, f"{folder}/{MANIFEST}")))


def read_slots(
    folder: str, layout: Layout, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield training sequences from slot ``start`` onward, as arrays with one sequence per row."""
    fs, path = FileSystem.from_uri(folder)
    stop = layout.n_sequences if stop is None else min(stop, layout.n_sequences)
    while start < stop:
        shard, index_in_shard = divmod(start, layout.sequences_per_shard)
        count = min(
            stop - start,
            layout.sequences_per_shard - index_in_shard,
            _SEQUENCES_PER_READ,
        )
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
            data = file.read_at(count * layout.stride, index_in_shard * layout.stride)
        yield np.frombuffer(data, layout.dtype).reshape(count, layout.sequence_length)
        start += count


def read_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards into a DataFrame with one row per sequence.

    Each row has the sequence's ``slot``, its ``sequence_id`` in document order, its ``shard`` and
    ``byte_offset``, its ``n_tokens`` excluding padding, and its raw ``ids``.
    """
    folder, layout = qualify_path(spark, folder), read_layout(spark, folder)
    shard_size = layout.sequences_per_shard
    length = layout.sequence_length

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            for block in read_slots(folder, layout, start, start + shard_size):
                slots = np.arange(start, start + len(block))
                ids = to_binary_array(block.ravel(), np.arange(len(block) + 1) * length)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence_id": layout.order.backward(slots),
                        "ids": ids,
                    }
                )
                start += len(block)

    first_slots = spark.range(0, layout.n_sequences, shard_size)
    return first_slots.mapInArrow(
        read_shards, "slot bigint, sequence_id bigint, ids binary"
    ).select(
        "slot",
        "sequence_id",
        F.expr(f"int(slot div {shard_size}) AS shard"),
        (F.col("slot") % shard_size * layout.stride).alias("byte_offset"),
        F.least(layout.n_tokens - F.col("sequence_id") * length, F.lit(length)).alias(
            "n_tokens"
        ),
        "ids",
    )


def _encode_runs(documents: DataFrame, encoder: Encoder, dtype: str) -> DataFrame:
    """Tokenize documents into one row per *run* of adjacent rows with consecutive document ids.

    Because the ids are consecutive, no other document can sort into the middle of a run.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            ids, bounds = broadcast_encoder.value.encode(batch["text"])
            doc_ids = batch["doc_id"].to_pylist()
            is_consecutive = [
                None not in pair and pair[0] + 1 == pair[1]
                for pair in zip([None, *doc_ids], [*doc_ids, None])
            ]
            run_bounds = np.flatnonzero(np.logical_not(is_consecutive))
            columns = {
                "first_doc_id": batch["doc_id"].take(run_bounds[:-1]),
                "doc_tokens": pa.ListArray.from_arrays(run_bounds, np.diff(bounds)),
                "n_tokens": np.diff(bounds[run_bounds]),
                "ids": to_binary_array(ids.astype(dtype), bounds[run_bounds]),
            }
            yield pa.record_batch(columns)

    runs = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(encode, _RUN_SCHEMA)
    tie_breaker = F.when(F.isnull("first_doc_id"), F.xxhash64("ids")).otherwise(
        -(2**63)
    )
    return runs.withColumns(
        {"run": F.monotonically_increasing_id(), "tie_breaker": tie_breaker}
    )


def _compute_run_offsets(runs: DataFrame) -> DataFrame:
    """Compute each run's starting token offset in document order."""
    ordered = runs.select(
        "run",
        F.coalesce("first_doc_id", F.lit(2**63 - 1)).alias("id"),
        "tie_breaker",
        "n_tokens",
    )
    offsets = with_preceding_aggregates(
        ordered, [], ["id", "tie_breaker", "run"], {"start": (F.sum, F.col("n_tokens"))}
    )
    return offsets.select("run", F.zeroifnull("start").alias("start"))


def _build_document_index(runs_with_offsets: DataFrame) -> DataFrame:
    """Return each document's ``n_tokens`` and ``start``, its global token offset in document order."""

    def explode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["doc_tokens"].flatten().to_numpy()
            run_indices = batch["doc_tokens"].value_parent_indices()
            first_doc_indices = lengths_to_bounds(
                batch["doc_tokens"].value_lengths().to_numpy()
            )[run_indices]
            token_offsets = lengths_to_bounds(lengths)
            columns = {
                "first_doc_id": batch["first_doc_id"].take(run_indices),
                "nth": np.arange(len(lengths)) - first_doc_indices,
                "start": batch["start"].to_numpy()[run_indices]
                + token_offsets[:-1]
                - token_offsets[first_doc_indices],
                "n_tokens": lengths,
            }
            yield pa.record_batch(columns)

    schema = "first_doc_id bigint, nth bigint, start bigint, n_tokens bigint"
    exploded = runs_with_offsets.select(
        "first_doc_id", "doc_tokens", "start"
    ).mapInArrow(explode_runs, schema)
    return exploded.selectExpr("first_doc_id + nth AS doc_id", "start", "n_tokens")


def _write_shards(
    runs_with_offsets: DataFrame,
    layout: Layout,
    shards: range,
    drafts: str,
    folder: str,
) -> None:
    """Repartition sequence fragments into one partition per shard, and write each in position order."""
    split_runs = partial(_split_into_fragments, layout=layout, shards=shards)
    fragments = runs_with_offsets.select("start", "ids").mapInArrow(
        split_runs, "position bigint, ids binary"
    )
    shard = F.expr(
        f"position div {layout.sequences_per_shard * layout.sequence_length}"
    )
    sharded = fragments.repartitionById(
        len(shards), (shard - shards.start).cast("int")
    ).sortWithinPartitions("position")
    written = sharded.mapInArrow(
        partial(_write_shard, layout=layout, drafts=drafts, folder=folder),
        "shard bigint",
    )
    if written.count() != len(shards):
        raise RuntimeError(
            f"Not all of the shards {shards.start} to {shards[-1]} were written"
        )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], layout: Layout, shards: range
) -> Iterator[pa.RecordBatch]:
    """Split runs at sequence boundaries and assign each fragment its ``position`` in the training order."""
    length = layout.sequence_length
    for start, ids in chain.from_iterable(
        zip(batch["start"].to_pylist(), batch["ids"]) for batch in batches
    ):
        ids = np.frombuffer(ids.as_buffer(), layout.dtype)
        if start + len(ids) == layout.n_tokens:
            ids = np.pad(
                ids, (0, -layout.n_tokens % length), constant_values=layout.pad_id
            )
        sequence_ids = np.arange(start // length, -(-(start + len(ids)) // length))
        fragment_starts = np.maximum(sequence_ids * length, start)
        slots = layout.order.forward(sequence_ids)
        fragments = to_binary_array(ids, np.append(fragment_starts - start, len(ids)))
        shard = slots // layout.sequences_per_shard
        batch = pa.record_batch(
            {"position": slots * length + fragment_starts % length, "ids": fragments}
        )
        yield batch.filter((shard >= shards.start) & (shard < shards.stop))


def _write_shard(
    batches: Iterator[pa.RecordBatch], layout: Layout, drafts: str, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a shard to a temporary file under ``drafts``, then move it into ``folder``.

    The write is idempotent: every task attempt produces the same bytes, so any of them may finish last.
    """
    fs, temp_path = FileSystem.from_uri(f"{drafts}/{generate_unique_name('shard')}")
    with fs.open_output_stream(temp_path) as file:
        for batch in batches:
            file.write(to_byte_buffer(batch["ids"])[0])
            shard = batch["position"][0].as_py() // (
                layout.sequences_per_shard * layout.sequence_length
            )
    fs.move(temp_path, FileSystem.from_uri(f"{folder}/{shard_name(shard)}")[1])
    yield pa.record_batch({"shard": [shard]})
