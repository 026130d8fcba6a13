"""Exact prefix filtering for similar passages: select a few shingles such that any match contains one of them.

A match can lack only a fraction of a passage's shingles, so it must contain one of the rarest as long as
more than that fraction is selected (Chaudhuri et al., *A Primitive Operator for Similarity Joins*, 2006). To
cover all passage lengths at once, shingles are selected rarest first until no passage can match without
them. Shingles that occur in no earlier document rank as the rarest and produce no candidates. This prunes
most passages, such as those that span boilerplate and new text, without joining the boilerplate's postings.

An *excerpt* is a run of a document's 64-bit ``shingles`` from ``start``, at least one passage long. It is
*dense* where enough of its shingles occur in other documents for it to contain a duplicate or its source.
A single count of all shingles identifies the dense parts, and later steps process only those.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pipekit.llm import arrays
from pipekit.llm.bundles import (
    BUNDLE_BYTES,
    exchange_by_key,
    build_records,
    unpack_records,
)
from pipekit.llm.corpus import Stage

SHINGLE_BYTES = 8
EXCERPT_SCHEMA = "doc_id bigint, start int, shingles binary"

_BUNDLE_SCHEMA = (
    f"bundle bigint, n_keys bigint, excerpts array<struct<{EXCERPT_SCHEMA}>>"
)
_DENSE_SCHEMA = f"{EXCERPT_SCHEMA}, facts binary"
_INDEX_SCHEMA = "shingle bigint, doc_id bigint, start int, end int"
_CONTENT_SCHEMA = "doc_id bigint, start int, content bigint"
_PROBE_SCHEMA = "doc_id bigint, excerpt int, shingle bigint, start int, end int"
# ``n_holders`` is a float to avoid integer overflow; only its order of magnitude matters.
_COUNT_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("first_id", "<i8"),
        ("n_holders", "<f4"),
        ("fewest", "<u2"),
        ("is_shared", "?"),
    ]
)
_SHINGLE_STATS_DTYPE = np.dtype([("level", "u1"), ("turn", "u1"), ("fewest", "<u2")])
_SLICE_BYTES = 2**18
_ROUNDING_TOLERANCE = 1e-4


def unpack_shingles(shingles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary ``shingles`` column into a flat array of hashes and its row bounds."""
    return unpack_records(shingles, np.dtype("<u8"))


def unpack_shingle_stats(stats: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ``facts`` column of dense excerpts into per-shingle statistics and their row bounds."""
    return unpack_records(stats, _SHINGLE_STATS_DTYPE)


def split_excerpt_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split excerpt batches into slices with about ``max_bytes`` of shingles each."""
    for batch in batches:
        yield from (
            batch[rows] for rows in arrays.text_slices(batch["shingles"], max_bytes)
        )


def bundle_excerpts(excerpts: DataFrame) -> DataFrame:
    """Pack excerpts into bundles. The result must be materialized before it is passed to ``find_dense_excerpts``."""

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_excerpt_batches(batches, BUNDLE_BYTES):
            rows = pa.ListArray.from_arrays(
                [0, len(batch)], batch.drop_columns("id").to_struct_array()
            )
            n_keys = unpack_shingles(batch["shingles"])[1][-1:]
            yield pa.record_batch(
                {"bundle": batch["id"][:1], "n_keys": n_keys, "excerpts": rows}
            )

    excerpts_with_id = excerpts.selectExpr(
        "doc_id", "start", "shingles", "xxhash64(doc_id, start) AS id"
    )
    return excerpts_with_id.mapInArrow(build_bundles, _BUNDLE_SCHEMA)


def find_dense_excerpts(
    bundles: DataFrame, width: int, min_similarity: float, stage: Stage
) -> DataFrame:
    """Return the dense parts of the excerpts, with three statistics per shingle in the ``facts`` column.

    ``level`` is the bit length of the shingle's count. ``turn`` is its probe priority (low levels first), or 0
    if no earlier document contains it. ``fewest`` is the minimum distinct shingle count of any passage that
    contains it. All three are 0 for a shingle that occurs in only one document.
    """
    extract_dense = partial(
        _extract_dense_parts, width=width, min_similarity=min_similarity
    )
    return exchange_by_key(
        bundles,
        partial(_compute_local_counts, width=width),
        _compute_global_counts,
        extract_dense,
        _DENSE_SCHEMA,
        stage,
    )


def index_shingles(dense_excerpts: DataFrame, width: int) -> DataFrame:
    """Build an inverted index from each shared ``shingle`` to its dense excerpts, whose passages begin in ``[start, end)``."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_excerpt_batches(batches):
            shingles, bounds = unpack_shingles(batch["shingles"])
            rows = arrays.row_indices(bounds)
            starts = batch["start"].to_numpy()
            is_indexed = _is_shared(batch) & (
                arrays.previous_occurrence_indices(shingles) < bounds[rows]
            )
            rows = rows[is_indexed]
            ends = (starts + np.diff(bounds) - width + 1).astype(np.int32)
            postings = {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts[rows],
                "end": ends[rows],
            }
            yield pa.record_batch(
                {"shingle": shingles[is_indexed].view(np.int64), **postings}
            )

    return dense_excerpts.mapInArrow(build_postings, _INDEX_SCHEMA)


def hash_passage_contents(dense_excerpts: DataFrame, width: int) -> DataFrame:
    """Return the ``start`` and ``content`` hash of every window of ``width`` consecutive shared shingles."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_excerpt_batches(batches):
            shingles, bounds = unpack_shingles(batch["shingles"])
            positions = arrays.concat_ranges(bounds[:-1], np.diff(bounds) - width + 1)
            positions = positions[
                arrays.window_minima(_is_shared(batch), width)[positions]
            ]
            hashes = arrays.window_hashes(shingles, width)[positions].view(np.int64)
            yield pa.record_batch(
                {**_to_document_positions(batch, bounds, positions), "content": hashes}
            )

    return dense_excerpts.mapInArrow(hash_batches, _CONTENT_SCHEMA)


def generate_probes(
    dense_excerpts: DataFrame,
    resolved_spans: DataFrame,
    min_level: int,
    width: int,
    min_similarity: float,
) -> DataFrame:
    """Return each probe ``shingle`` whose postings must be compared with the candidate span ``[start, end)``.

    ``excerpt`` is the start of the enclosing dense excerpt. ``resolved_spans`` has, per ``doc_id``, the ``spans`` of
    shingles that need no further match. Matches that share a shingle below ``min_level`` are not searched for.
    """

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_excerpt_batches(batches):
            yield _choose_probes(batch, min_level, width, min_similarity)

    return (
        dense_excerpts.join(resolved_spans, "doc_id", "left")
        .mapInArrow(select_probes, _PROBE_SCHEMA)
        .distinct()
    )


def distinct_counts(values: np.ndarray, width: int) -> np.ndarray:
    """Return ``width`` minus the number of repeats in the window of ``width`` values starting at each position."""
    order = arrays.grouping_order(values)
    is_repeat = (values[order[1:]] == values[order[:-1]]) & (np.diff(order) < width)
    starts = np.maximum(order[1:][is_repeat] - width + 1, 0)
    ends = order[:-1][is_repeat] + 1
    return width - np.cumsum(
        np.bincount(starts, minlength=len(values))
        - np.bincount(ends, minlength=len(values))
    )


def find_unresolved_spans(
    is_matchable: np.ndarray,
    prev_indices: np.ndarray,
    is_resolved: np.ndarray,
    min_distinct: np.ndarray,
    bounds: np.ndarray,
    width: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the spans in which a matching passage could still cover unresolved shingles.

    :param is_matchable: whether the shingle may occur in a matching passage.
    :param prev_indices: the shingles' ``previous_occurrence_indices``, used to count repeats only once.
    :param min_distinct: lower bound on the distinct shingle count of any passage or match containing the shingle.
    """
    rows = arrays.row_indices(bounds)
    starts = arrays.concat_ranges(bounds[:-1], np.diff(bounds) - width + 1)
    # A passage's first ``width`` shingles are counted exactly. After that, possible repeats are counted optimistically.
    may_count = np.where(
        is_matchable,
        prev_indices < np.arange(len(rows)) - width,
        prev_indices < bounds[rows],
    )

    def compute_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return arrays.sliding_distinct_sums(weights, prev_indices, width)[
            starts
        ], np.cumsum(weights * may_count)

    window_sums, prefix_sums = compute_sums(is_matchable - float(min_similarity))
    # Offset each row's sums far enough below the previous row's that no passage crosses a row boundary.
    prefix_sums -= 2 * (bounds[rows] + bounds[rows + 1])
    ends = (
        arrays.last_index_at_least(
            prefix_sums,
            prefix_sums[starts + width - 1] - window_sums - _ROUNDING_TOLERANCE,
        )
        + 1
    )
    starts, ends = starts[ends - starts >= width], ends[ends - starts >= width]

    min_overlap = np.ceil(
        2 * min_distinct * min_similarity / (1 + min_similarity) - _ROUNDING_TOLERANCE
    )
    window_sums, prefix_sums = compute_sums(is_matchable / np.maximum(min_overlap, 1))
    has_min_overlap = (
        window_sums + prefix_sums[ends - 1] - prefix_sums[starts + width - 1]
        >= 1 - _ROUNDING_TOLERANCE
    )
    starts, ends = starts[has_min_overlap], ends[has_min_overlap]

    matchable_indices = np.flatnonzero(is_matchable)
    n_matchable = arrays.lengths_to_bounds(is_matchable)
    n_unresolved = arrays.lengths_to_bounds(~is_resolved)
    has_unresolved = (
        n_unresolved[matchable_indices[n_matchable[ends] - 1] + 1]
        > n_unresolved[matchable_indices[n_matchable[starts]]]
    )
    row_shifts = rows[starts[has_unresolved]] << 32
    starts, ends = arrays.find_covered_intervals(
        row_shifts + starts[has_unresolved], row_shifts + ends[has_unresolved]
    )
    return starts % 2**32, ends % 2**32


def _compute_local_counts(bundle: pa.RecordBatch, width: int) -> np.ndarray:
    """Count the occurrences of each shingle within one bundle."""
    doc_ids, _, shingles = bundle["excerpts"].flatten().flatten()
    shingles, bounds = unpack_shingles(shingles)
    n_distinct = distinct_counts(shingles, width)
    n_distinct[
        arrays.concat_ranges(bounds[1:] - width + 1, np.full(len(doc_ids), width - 1))
    ] = width
    n_distinct = (
        np.pad(n_distinct, (width - 1, 0), constant_values=width)
        .clip(max=2**16 - 1)
        .astype(np.uint16)
    )
    shingle_doc_ids = np.repeat(doc_ids.to_numpy(), np.diff(bounds))
    counts = build_records(
        _COUNT_DTYPE,
        shingles,
        shingle_doc_ids,
        1,
        arrays.window_minima(n_distinct, width),
        False,
    )
    return _aggregate_counts(counts, np.argsort(shingles))[0]


def _compute_global_counts(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the global count and input row index for each local count of a shingle that occurs in multiple documents."""
    counts, bounds = unpack_records(packed, _COUNT_DTYPE)
    order = arrays.grouping_order(counts["key"])
    totals, group_sizes = _aggregate_counts(counts, order)
    shared_indices = np.flatnonzero(totals["is_shared"])
    rows = arrays.row_indices(bounds)[
        order[np.repeat(totals["is_shared"], group_sizes)]
    ]
    return totals.take(np.repeat(shared_indices, group_sizes[shared_indices])), rows


def _aggregate_counts(
    counts: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate counts by key and return the totals and group sizes. ``order`` must make equal keys adjacent."""
    bounds = arrays.run_bounds(counts["key"][order])
    totals = counts.take(order[bounds[:-1]])
    group_sizes = np.diff(bounds)
    repeated = np.flatnonzero(group_sizes > 1)
    counts = counts.take(
        order[arrays.concat_ranges(bounds[repeated], group_sizes[repeated])]
    )
    group_starts = arrays.lengths_to_bounds(group_sizes[repeated])[:-1]
    for name, reducer in zip(
        _COUNT_DTYPE.names[1:], (np.minimum, np.add, np.minimum, np.logical_or)
    ):
        totals[name][repeated] = reducer.reduceat(counts[name], group_starts)
    totals["is_shared"][repeated] |= totals["first_id"][repeated] < np.maximum.reduceat(
        counts["first_id"], group_starts
    )
    return totals, group_sizes


def _extract_dense_parts(
    bundle: pa.RecordBatch, answers: pa.Array, width: int, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    excerpts = pa.RecordBatch.from_struct_array(bundle["excerpts"].flatten())
    counts = unpack_records(answers, _COUNT_DTYPE)[0]
    shingles, bounds = unpack_shingles(excerpts["shingles"])
    count_indices = arrays.index_of(shingles, counts["key"])
    shared_indices = np.flatnonzero(count_indices >= 0)
    counts = counts.take(count_indices[shared_indices])
    rows = arrays.row_indices(bounds)[shared_indices]
    levels = np.frexp(counts["n_holders"])[1]
    # Within a frequency level, probe every fourth shingle first, which is usually enough.
    priorities = 2 * levels + ((shared_indices - bounds[rows]) % 4 > 0)
    stats = np.zeros(len(shingles), _SHINGLE_STATS_DTYPE)
    stats["level"][shared_indices] = levels
    stats["turn"][shared_indices] = priorities * (
        counts["first_id"] < excerpts["doc_id"].to_numpy()[rows]
    )
    stats["fewest"][shared_indices] = counts["fewest"]

    for batch in split_excerpt_batches(
        [excerpts.append_column("facts", arrays.to_binary_array(stats, bounds))]
    ):
        (shingles, bounds), stats = (
            unpack_shingles(batch["shingles"]),
            unpack_shingle_stats(batch["facts"])[0],
        )
        min_distinct = stats["fewest"].astype(np.int64)
        is_resolved = np.zeros(len(shingles), bool)
        columns = (
            min_distinct > 0,
            arrays.previous_occurrence_indices(shingles),
            is_resolved,
            min_distinct,
        )
        starts, ends = find_unresolved_spans(*columns, bounds, width, min_similarity)
        dense_indices, dense_bounds = arrays.concat_ranges(
            starts, ends - starts
        ), arrays.lengths_to_bounds(ends - starts)
        shingles, stats = (
            arrays.to_binary_array(column.take(dense_indices), dense_bounds)
            for column in (shingles, stats)
        )
        yield pa.record_batch(
            {
                **_to_document_positions(batch, bounds, starts),
                "shingles": shingles,
                "facts": stats,
            }
        )


def _to_document_positions(
    excerpts: pa.RecordBatch, bounds: np.ndarray, positions: np.ndarray
) -> dict[str, pa.Array]:
    """Map positions in the excerpts' flattened shingles to a ``doc_id`` and a ``start`` offset in that document."""
    rows = bounds.searchsorted(positions, "right") - 1
    starts = excerpts["start"].to_numpy()[rows] + positions - bounds[rows]
    return {
        "doc_id": excerpts["doc_id"].take(rows),
        "start": pa.array(starts, pa.int32()),
    }


def _is_shared(dense_excerpts: pa.RecordBatch) -> np.ndarray:
    return unpack_shingle_stats(dense_excerpts["facts"])[0]["fewest"] > 0


def _choose_probes(
    batch: pa.RecordBatch, min_level: int, width: int, min_similarity: float
) -> pa.RecordBatch:
    shingles, bounds = unpack_shingles(batch["shingles"])
    shifts = bounds[:-1] - batch["start"].to_numpy()
    levels, priorities, min_distinct = (
        unpack_shingle_stats(batch["facts"])[0][name].astype(np.int64)
        for name in _SHINGLE_STATS_DTYPE.names
    )

    is_resolved = np.zeros(len(shingles), bool)
    rows, *resolved_spans = arrays.flatten_struct_lists(batch["spans"])
    resolved_starts, ends = (
        np.clip(shifts[rows] + positions, bounds[rows], bounds[rows + 1])
        for positions in resolved_spans
    )
    is_resolved[arrays.concat_ranges(resolved_starts, ends - resolved_starts)] = True

    rows = arrays.row_indices(bounds)
    is_matchable = (priorities > 0) & (levels >= min_level)
    pending = np.arange(len(shingles))
    probes = [np.empty((3, 0), np.int64)]
    while n_pending := len(pending):
        columns = (
            is_matchable[pending],
            arrays.previous_occurrence_indices(shingles[pending]),
            is_resolved[pending],
            min_distinct[pending],
        )
        starts, ends = find_unresolved_spans(*columns, bounds, width, min_similarity)
        pending, bounds = pending[
            arrays.concat_ranges(starts, ends - starts)
        ], arrays.lengths_to_bounds(ends - starts)
        # A smaller span has fewer possible repeats, so it may shrink again without another probe.
        if len(pending) < n_pending:
            continue
        is_probe = is_matchable[pending] & (
            priorities[pending] == priorities[pending[is_matchable[pending]]].min()
        )
        span_indices = arrays.row_indices(bounds)
        probes.append(
            np.stack(
                [
                    pending,
                    pending[bounds[span_indices]],
                    pending[bounds[span_indices + 1] - width] + 1,
                ]
            )[:, is_probe]
        )
        keys = shingles[pending] + span_indices.view(np.uint64)
        is_matchable[pending[np.isin(keys, keys[is_probe])]] = False

    positions, *span_indices = np.hstack(probes)
    starts, ends = (np.array(span_indices) - shifts[rows[positions]]).astype(np.int32)
    excerpt_keys = {
        "doc_id": batch["doc_id"].take(rows[positions]),
        "excerpt": batch["start"].take(rows[positions]),
    }
    return pa.record_batch(
        {
            **excerpt_keys,
            "shingle": shingles[positions].view(np.int64),
            "start": starts,
            "end": ends,
        }
    )
