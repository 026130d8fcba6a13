"""Shortest-pack-first packing of documents into training sequences.

Packing is planned on the histogram of piece lengths, whose size depends only on the sequence
length (Krell et al., *Efficient Sequence Packing without Cross-contamination*, 2021). The plan is a
list of patterns with counts, and each piece is assigned a slot by its rank among pieces of equal length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipekit.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    split_text_batches,
)
from pipekit.llm.corpus import store, text_or_empty
from pipekit.llm.ranks import with_rank
from pipekit.llm.tokens import BATCH_BYTES, Encoder
from pipekit.sources.storage import generate_unique_name
from pipekit.sources.tables import create_literal_df

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, repeats bigint, first_sequence bigint, offset bigint"


class Pattern(NamedTuple):
    """A packing layout shared by ``count`` sequences. ``runs`` holds (piece length, repeat count) pairs."""

    n_tokens: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def plus(self, length: int, repeats: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences that extends this one with ``repeats`` pieces of ``length``."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.n_tokens + length * repeats, tuple(runs.items()), count)


def encode_and_split(
    documents: DataFrame, encoder: Encoder, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, splitting any longer than ``max_length`` into full-length pieces and a remainder.

    Returns ``doc_id``, the piece's ``start`` and ``length``, the document's ``doc_tokens``, and the token
    ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields one piece containing only
    the end-of-text token. Duplicate rows are encoded separately, and null ids are preserved.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            ids, bounds = broadcast_encoder.value.encode(batch["text"])
            doc_tokens = np.diff(bounds)
            n_pieces = -(-doc_tokens // max_length)
            rows = np.repeat(np.arange(len(batch)), n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_length
            lengths = np.minimum(doc_tokens[rows] - starts, max_length)
            columns = {
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    **columns,
                    "ids": to_binary_array(ids, lengths_to_bounds(lengths)),
                }
            )

    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(encode_batches, _PIECE_SCHEMA)


def plan_patterns(
    histogram: Mapping[int, int], max_length: int = SEQUENCE_LENGTH
) -> list[Pattern]:
    """Plan a packing from a length histogram, placing pieces longest first into the shortest existing sequences.

    Sequences with the same layout are tracked as one pattern with a count. If a piece does not fit in
    the shortest sequence, new sequences are created with as many pieces of that length as fit.
    """
    if not all(length and 0 < length <= max_length for length in histogram):
        raise ValueError(f"Every piece must have 1 to {max_length} tokens")
    patterns: list[Pattern] = []

    def push_patterns(*new_patterns: Pattern) -> None:
        for pattern in new_patterns:
            if pattern.count and pattern.n_tokens:
                heapq.heappush(patterns, pattern)

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].n_tokens + length <= max_length:
            shortest = heapq.heappop(patterns)
            n_placed = min(n_remaining, shortest.count)
            push_patterns(
                shortest.plus(length, 1, n_placed),
                shortest._replace(count=shortest.count - n_placed),
            )
            n_remaining -= n_placed
        empty = Pattern(0, (), 0)
        per_sequence = max_length // length
        push_patterns(
            empty.plus(length, per_sequence, n_remaining // per_sequence),
            empty.plus(length, n_remaining % per_sequence, 1),
        )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based with no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and ``length`` columns; others are passed through. Ties between
    pieces of equal length are broken by a hash of id and start, so the packing does not depend on
    partitioning. Every row gets its own slot, including duplicates and rows with a null id.
    """
    pieces = store(pieces)
    patterns = plan_patterns(
        dict(pieces.groupBy("length").count().collect()), max_length
    )
    rank_col = generate_unique_name("rank")
    slot_col = generate_unique_name("seat")
    # Each length adds at most three patterns, so the size of this table is bounded by the sequence length alone.
    slots = create_literal_df(
        pieces.sparkSession, _assign_slots(patterns), _SLOT_SCHEMA
    ).select(F.struct("*").alias(slot_col))

    slot = F.col(slot_col)
    relative_rank = F.col(rank_col) - slot["first_rank"]
    join_condition = (
        (F.col("length") == slot["length"])
        & (relative_rank >= 0)
        & (F.col(rank_col) < slot["end_rank"])
    )
    assigned = with_rank(pieces, "length", ["doc_id", "start"], rank_col).join(
        F.broadcast(slots), join_condition
    )
    placement = {
        "sequence_id": slot["first_sequence"]
        + F.call_function("div", relative_rank, slot["repeats"]),
        "offset": slot["offset"] + relative_rank % slot["repeats"] * slot["length"],
    }
    return assigned.withColumns(placement).drop(rank_col, slot_col)


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``max_length``, plus the ``doc_ids`` and
    ``lengths`` of its pieces, which a trainer uses to build attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        ).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.call_function(
        "rpad", ids, F.lit(4 * max_length), F.lit(pad_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.length AS lengths"),
    )


def _assign_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per run of each pattern, allocating the next range of ranks for its piece length."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.count
