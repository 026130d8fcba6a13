"""Executor-side NumPy and Arrow helpers for size-bounded batches and ragged arrays.

A ragged array is a flat array plus *bounds* (row offsets): row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pipekit.llm.hashing import xxh64

SLICE_BYTES = 2**20

_ROW_OVERHEAD_BYTES = 256
# Matches the seed of Spark's built-in xxhash64 function.
_SHINGLE_SEED = 42
# The SplitMix64 finalizer multipliers and increment.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each row."""
    return np.diff(lengths_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal ranges covered by at least ``min_depth`` half-open intervals."""
    endpoints, inverse = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    deltas = np.bincount(inverse, np.repeat([1, -1], len(starts)), len(endpoints))
    transitions = np.diff((np.cumsum(deltas) >= min_depth).astype(np.int8), prepend=0)
    return endpoints[transitions > 0], endpoints[transitions < 0]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    edges = np.concatenate(
        [[0], np.stack(find_covered_intervals(starts, ends), axis=1).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def index_of(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def grouping_order(values: np.ndarray) -> np.ndarray:
    """Return a permutation that groups equal integers, preserving their order within each group."""
    # Sorting values is several times faster than argsort, so pack each index into the low bits of a hash.
    index_mask = np.uint64(2 ** len(values).bit_length() - 1)
    hashes = values.astype(np.uint64) * np.uint64(_GOLDEN_RATIO)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(values), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    hashes = hashes[order]
    return (
        order[np.argsort(hashes, kind="stable")]
        if (hashes[1:] < hashes[:-1]).any()
        else order
    )


def previous_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = grouping_order(values)
    is_repeat = values[order[1:]] == values[order[:-1]]
    prev_indices = np.full(len(values), -1)
    prev_indices[order[1:][is_repeat]] = order[:-1][is_repeat]
    return prev_indices


def first_occurrence_indices(prev_indices: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence, given the ``previous_occurrence_indices``."""
    first_indices = np.arange(len(prev_indices))
    pending = np.flatnonzero(prev_indices >= 0)
    first_indices[pending] = prev_indices[pending]
    while len(pending := pending[prev_indices[first_indices[pending]] >= 0]):
        first_indices[pending] = first_indices[first_indices[pending]]
    return first_indices


def sliding_distinct_sums(
    weights: np.ndarray, prev_indices: np.ndarray, width: int
) -> np.ndarray:
    """Sum the weights of the distinct values in each sliding window, given the ``previous_occurrence_indices``."""
    indices = np.arange(len(weights))
    first_windows = np.maximum(np.maximum(prev_indices, indices - width) + 1, 0)
    deltas = np.bincount(first_windows, weights, len(weights))
    deltas[1:] -= weights[:-1]
    return deltas[: max(len(weights) - width + 1, 0)].cumsum()


def last_index_at_least(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the last index whose value is at least each threshold, or -1 if there is none."""
    return (
        len(values) - 1 - np.maximum.accumulate(values[::-1]).searchsorted(thresholds)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, which must already be well mixed."""

    def combine_hashes(
        left: np.ndarray, right: np.ndarray, window_size: int
    ) -> np.ndarray:
        return left * np.uint64(pow(_GOLDEN_RATIO, window_size, 2**64)) + right

    return _reduce_sliding_windows(values, width, combine_hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_sliding_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings or binaries, and their row bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per row."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs column into the parent row indices, followed by one array per struct field."""
    return [
        column.to_numpy()
        for column in (lists.value_parent_indices(), *lists.flatten().flatten())
    ]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace, and return the non-empty words and their row bounds."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    word_offsets = lengths_to_bounds(is_word.to_numpy(zero_copy_only=False))
    return parts.flatten().filter(is_word), word_offsets[parts.offsets.to_numpy()]


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each ``width``-word shingle (ASCII-lowercased, space-joined), and the row bounds.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    words, bounds = split_words(pc.ascii_lower(texts))
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(bounds[:-1], n_shingles)
    ends = np.minimum(starts + width, np.repeat(bounds[1:], n_shingles))
    return xxh64(
        data, offsets[starts], offsets[ends] - 1, _SHINGLE_SEED
    ), lengths_to_bounds(n_shingles)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each ASCII-lowercased word."""
    data, bounds = to_byte_buffer(pc.ascii_lower(words))
    return xxh64(data, bounds[:-1], bounds[1:], _SHINGLE_SEED)


def row_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into slices that exceed ``max_size`` by at most one row, to limit the size of temporary arrays."""
    for start, end in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // max_size).tolist()
    ):
        yield slice(start, end)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split non-null texts into row slices of about ``max_bytes`` each."""
    return row_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of ``text``."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], max_bytes))


def map_slices(
    texts: pa.Array, func: Callable[[pa.Array], pa.Array], max_bytes: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``func`` to about ``max_bytes`` of texts at a time and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[rows]) for rows in text_slices(texts, max_bytes)]
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no key spans two batches.

    The caller must limit the number of rows per key.
    """
    buffered = []
    for batch in batches:
        last_key_start = int(run_bounds(*(batch[key].to_numpy() for key in keys))[-2])
        if last_key_start and sum(map(len, buffered)) + len(batch) >= min_rows:
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = [batch[last_key_start:]]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce sliding windows with ``combine``, at most doubling their size per pass until it reaches ``width``."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:], window_size)
        window_size = window_size + step
    return values
