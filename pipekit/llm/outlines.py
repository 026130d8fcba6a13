"""Candidate generation for passages with many near duplicates, avoiding an all-pairs comparison.

Two passages are matched on the rarest shingle they share (see ``prefix_filter``). For a shingle of a given level,
only an *outline* of each passage containing it matters: the part that is dense in shingles of that level or above,
with rarer shingles masked. Identical outlines are deduplicated, keeping the earliest.

An outline is a *variant* of an earlier *reference* outline (``model`` in the code) if the reference contains all
its shingles in the same order. The reference then matches at least as well, except at a *shortcut*, where the
variant omits words. A shortcut only benefits a passage that omits those words too, in a *skipped range*. Passages
are therefore paired with references, and with a variant only where their skipped ranges overlap its shortcuts.
Outlines without a reference are never pruned, so no duplicate is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipekit.llm import arrays
from pipekit.llm.corpus import Stage
from pipekit.llm.prefix_filter import (
    SHINGLE_BYTES,
    split_excerpt_batches,
    find_unresolved_spans,
    unpack_shingle_stats,
    unpack_shingles,
)
from pipekit.operators.ranking import top_n

_SPAN_COLUMNS = ("doc_id", "excerpt", "start", "end")
_SOURCE_COLUMNS = ("source_id", "source_start", "source_end")
_OUTLINE_SCHEMA = "source_id bigint, source_start int, source_end int, n_shown bigint, shingles binary, keys array<bigint>"
_GAP_FIELDS = ("low", "high", "min_overlap")
_GAPS_TYPE = "array<struct<low: bigint, high: bigint, min_overlap: bigint>>"
_POSITIONS_PER_BIN = 16
_MAX_REFERENCE_CANDIDATES = 4


def find_probe_pairs(
    probes: DataFrame,
    dense_excerpts: DataFrame,
    min_level: int,
    width: int,
    min_similarity: float,
    stage: Stage,
) -> DataFrame:
    """Pair each probe's span with the earlier sources that contain its shingle, pruning redundant sources.

    Probe shingles must have a level of at least ``min_level``.
    """
    outlines = stage(
        _distinct_outlines(dense_excerpts, min_level, width, min_similarity)
    )
    postings = outlines.select(
        "outline", *_SOURCE_COLUMNS, "n_shown", F.explode("keys").alias("shingle")
    )
    postings = stage(
        postings.join(
            probes.select("shingle").distinct().hint("shuffle_hash"), "shingle", "semi"
        )
    )
    references = outlines.selectExpr("outline AS model", "shingles AS model_shingles")

    candidates = _find_reference_candidates(postings, stage).join(
        outlines.select("outline", *_SOURCE_COLUMNS, "shingles"), "outline"
    )
    variants = _with_gaps(
        candidates.join(references, "model"),
        partial(_find_shortcuts, min_similarity=min_similarity),
    )
    variants = stage(
        top_n(
            variants.filter(F.isnotnull("gaps")),
            ["outline"],
            [F.size("gaps"), "model_id", "model"],
            1,
        )
    )
    shortcut_references = variants.filter(F.size("gaps") > 0).select("model").distinct()

    postings = postings.join(
        variants.select("outline").subtract(shortcut_references), "outline", "anti"
    )
    pairs = probes.join(postings, "shingle").filter("source_id < doc_id")
    pairs = stage(
        pairs.select(
            *_SPAN_COLUMNS, *_SOURCE_COLUMNS, F.col("outline").alias("model")
        ).distinct()
    )
    if shortcut_references.isEmpty():
        return pairs.drop("model")

    spans = _join_span_shingles(
        pairs.drop(*_SOURCE_COLUMNS).join(shortcut_references, "model", "semi"),
        dense_excerpts,
        width,
    )
    skipped_ranges = _with_gaps(
        spans.join(references, "model"),
        partial(_find_skipped_ranges, min_similarity=min_similarity),
    )
    return pairs.drop("model").union(
        _join_overlapping_gaps(skipped_ranges, variants).select(
            *_SPAN_COLUMNS, *_SOURCE_COLUMNS
        )
    )


def _distinct_outlines(
    dense_excerpts: DataFrame, min_level: int, width: int, min_similarity: float
) -> DataFrame:
    """Return each distinct ``outline`` with its earliest source. ``keys`` holds the shingles at exactly its level."""

    def generate_outlines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_excerpt_batches(batches):
            stats, bounds = unpack_shingle_stats(batch["facts"])
            for level in np.unique(stats["level"][stats["level"] >= min_level]):
                has_level = np.logical_or.reduceat(stats["level"] == level, bounds[:-1])
                yield _build_outlines(
                    batch.filter(has_level), level, width, min_similarity
                )

    outlines = dense_excerpts.mapInArrow(generate_outlines, _OUTLINE_SCHEMA).filter(
        F.size("keys") > 0
    )
    return top_n(
        outlines.withColumn("outline", F.xxhash64("shingles", "keys")),
        ["outline"],
        _SOURCE_COLUMNS,
        1,
    ).drop("place")


def _build_outlines(
    dense_excerpts: pa.RecordBatch, level: int, width: int, min_similarity: float
) -> pa.RecordBatch:
    (shingles, bounds), stats = (
        unpack_shingles(dense_excerpts["shingles"]),
        unpack_shingle_stats(dense_excerpts["facts"])[0],
    )
    columns = (
        stats["level"] >= level,
        arrays.previous_occurrence_indices(shingles),
        np.zeros(len(shingles), bool),
    )
    starts, ends = find_unresolved_spans(
        *columns, stats["fewest"].astype(np.int64), bounds, width, min_similarity
    )
    rows = bounds.searchsorted(starts, "right") - 1
    source_ends = (
        dense_excerpts["start"].to_numpy() + np.diff(bounds) - width + 1
    ).astype(np.int32)
    source_columns = dict(
        zip(
            _SOURCE_COLUMNS,
            (
                dense_excerpts["doc_id"].take(rows),
                dense_excerpts["start"].take(rows),
                source_ends[rows],
            ),
        )
    )

    span_indices = arrays.concat_ranges(starts, ends - starts)
    bounds = arrays.lengths_to_bounds(ends - starts)
    shingles = shingles[span_indices]
    levels = stats["level"][span_indices]
    previous = arrays.previous_occurrence_indices(shingles)
    is_repeat = previous >= bounds[arrays.row_indices(bounds)]
    # Leave repeated shingles unmasked: every masked shingle lowers similarity equally, but a repeated one does not.
    is_unmasked = (levels >= level) | is_repeat
    is_key = (levels == level) & ~is_repeat
    is_unmasked[previous[is_repeat]] = True
    keys = pa.ListArray.from_arrays(
        arrays.lengths_to_bounds(is_key)[bounds], shingles[is_key].view(np.int64)
    )
    shingle_columns = {
        "n_shown": arrays.row_sums(is_unmasked, bounds),
        "shingles": arrays.to_binary_array(shingles * is_unmasked, bounds),
    }
    return pa.record_batch({**source_columns, **shingle_columns, "keys": keys})


def _find_reference_candidates(postings: DataFrame, stage: Stage) -> DataFrame:
    """For each outline, pick a few earlier ones that share a key and have more unmasked shingles than any before them."""
    min_keys = stage(
        postings.groupBy("outline", "source_id", "n_shown").agg(
            F.min("shingle").alias("shingle")
        )
    )
    references = postings.selectExpr(
        "shingle", "n_shown AS size", "source_id", "outline"
    ).groupBy("shingle", "size")
    references = references.agg(
        F.min(F.struct(F.col("source_id").alias("model_id"), "outline")).alias("first")
    )
    size_desc_window = Window.partitionBy("shingle").orderBy(F.desc("size"))
    references = references.withColumn(
        "earliest", F.min("first").over(size_desc_window)
    ).filter("first = earliest")
    references = references.selectExpr(
        "shingle", "size", "first.model_id", "first.outline AS model"
    )
    candidates = min_keys.join(references, "shingle").filter(
        "model_id < source_id AND size >= n_shown"
    )
    return top_n(
        candidates, ["outline"], ["model_id", "model"], _MAX_REFERENCE_CANDIDATES
    ).select("outline", "model", "model_id")


def _join_span_shingles(
    spans: DataFrame, dense_excerpts: DataFrame, width: int
) -> DataFrame:
    offset = F.col("start") - F.col("excerpt")
    n_shingles = F.col("end") - F.col("start") + width - 1
    joined = spans.join(
        dense_excerpts.selectExpr("doc_id", "start AS excerpt", "shingles"),
        ["doc_id", "excerpt"],
    )
    return joined.withColumn(
        "shingles",
        F.substr("shingles", SHINGLE_BYTES * offset + 1, SHINGLE_BYTES * n_shingles),
    )


def _join_overlapping_gaps(
    skipped_ranges: DataFrame, shortcuts: DataFrame
) -> DataFrame:
    """Range-join spans to earlier variants of the same reference where gaps overlap by at least ``min_overlap``."""
    bins = F.expr(
        f"explode(sequence(low div {_POSITIONS_PER_BIN}, (high - 1) div {_POSITIONS_PER_BIN}))"
    )
    span_gaps, variant_gaps = (
        df.select("*", F.inline("gaps")).withColumn("bin", bins)
        for df in (skipped_ranges, shortcuts)
    )
    overlap = F.least("own.high", "other.high") - F.greatest("own.low", "other.low")
    pairs = (
        span_gaps.alias("own")
        .join(variant_gaps.alias("other"), ["model", "bin"])
        .filter("source_id < doc_id")
    )
    return pairs.filter(overlap >= F.col("other.min_overlap"))


def _with_gaps(pairs: DataFrame, find_gaps: Callable[..., pa.Array]) -> DataFrame:
    """Replace ``shingles`` and ``model_shingles`` with the ``gaps`` between them, as positions in the reference."""
    shingle_columns = ["shingles", "model_shingles"]

    def compute_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                np.diff(arrays.to_byte_buffer(batch[col_name])[1])
                for col_name in shingle_columns
            )
            for rows in arrays.row_slices(sizes, arrays.SLICE_BYTES):
                own, model = (
                    unpack_shingles(batch[col_name][rows])
                    for col_name in shingle_columns
                )
                yield batch[rows].drop_columns(shingle_columns).append_column(
                    "gaps", find_gaps(*own, *model)
                )

    return pairs.mapInArrow(
        compute_gaps,
        pairs.drop(*shingle_columns)
        .withColumn("gaps", F.lit(None).cast(_GAPS_TYPE))
        .schema,
    )


def _find_shortcuts(
    own: np.ndarray,
    bounds: np.ndarray,
    model: np.ndarray,
    model_bounds: np.ndarray,
    min_similarity: float,
) -> pa.Array:
    """Return each outline's shortcuts, or null if it is not a variant of the reference."""
    unmasked_indices, rows, ref_positions = _find_reference_positions(
        own, bounds, model, model_bounds
    )
    is_row_start = np.diff(rows, prepend=-1) > 0
    row_starts = np.flatnonzero(is_row_start)

    # With repeated shingles, a reference can only replace an outline that it matches position by position.
    shifts = (ref_positions - unmasked_indices)[row_starts]
    is_aligned = (bounds[:-1] + shifts >= model_bounds[:-1]) & (
        bounds[1:] + shifts <= model_bounds[1:]
    )
    is_aligned &= np.logical_and.reduceat(
        model.take(unmasked_indices + shifts[rows], mode="clip")
        == own[unmasked_indices],
        row_starts,
    )
    is_repeat = (
        arrays.previous_occurrence_indices(model)
        >= model_bounds[arrays.row_indices(model_bounds)]
    ) & (model > 0)
    outline_steps = np.diff(unmasked_indices, prepend=0)
    ref_steps = np.diff(ref_positions, prepend=0)
    is_ordered = np.logical_and.reduceat(
        (ref_positions >= 0) & (is_row_start | (ref_steps > 0)), row_starts
    )
    is_ordered &= arrays.row_sums(is_repeat, model_bounds) == 0

    shortcut_indices = np.flatnonzero(
        is_ordered[rows] & ~is_row_start & (ref_steps > outline_steps)
    )
    lengths = ref_steps[shortcut_indices] - 1
    ends = ref_positions[shortcut_indices]
    # Shared shingles needed to offset the reference's extra length. Fewer leave a skipped range of ``lengths // min_shared``.
    min_shared = (
        np.ceil(
            (ref_steps - outline_steps)[shortcut_indices]
            * min_similarity
            / (1 + min_similarity)
        )
        .astype(np.int64)
        .clip(min=1)
    )
    is_longer = is_ordered & (np.diff(bounds) > np.diff(model_bounds))
    gaps = _build_gap_lists(
        ends - lengths, ends, lengths // min_shared, is_longer, model_bounds
    )
    return pa.ListArray.from_arrays(
        gaps.offsets, gaps.values, mask=pa.array(~(is_aligned | is_ordered))
    )


def _find_skipped_ranges(
    own: np.ndarray,
    bounds: np.ndarray,
    model: np.ndarray,
    model_bounds: np.ndarray,
    min_similarity: float,
) -> pa.Array:
    """Return the ranges of the reference that each span skips between consecutive shared shingles."""
    _, rows, ref_positions = _find_reference_positions(own, bounds, model, model_bounds)
    rows = rows[ref_positions >= 0]
    ref_positions = ref_positions[ref_positions >= 0]
    is_skip = (np.diff(rows) == 0) & (np.abs(np.diff(ref_positions)) > 1)
    before, after = np.sort(
        [ref_positions[:-1][is_skip], ref_positions[1:][is_skip]], axis=0
    )
    lows, highs = arrays.find_covered_intervals(before + 1, after)
    is_longer = min_similarity * np.diff(bounds) > np.diff(model_bounds)
    return _build_gap_lists(lows, highs, np.ones_like(lows), is_longer, model_bounds)


def _find_reference_positions(
    own: np.ndarray, bounds: np.ndarray, model: np.ndarray, model_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unmasked indices of ``own``, their rows, and each shingle's first position in its reference, or -1."""
    unmasked_indices = np.flatnonzero(own)
    rows = arrays.row_indices(bounds)[unmasked_indices]
    ref_rows = arrays.row_indices(model_bounds)
    return (
        unmasked_indices,
        rows,
        arrays.index_of(
            own[unmasked_indices] + rows.view(np.uint64),
            model + ref_rows.view(np.uint64),
        ),
    )


def _build_gap_lists(
    lows: np.ndarray,
    highs: np.ndarray,
    min_overlaps: np.ndarray,
    is_longer: np.ndarray,
    model_bounds: np.ndarray,
) -> pa.ListArray:
    """Group gaps by row, with positions relative to the start of the row's reference.

    Rows flagged by ``is_longer`` get an extra sentinel gap past the end of the reference. It joins passages
    that are too long to match the reference with the variants that are longer than the reference.
    """
    rows = model_bounds.searchsorted(lows, "right") - 1
    longer_rows = np.flatnonzero(is_longer)
    interior_gaps = [
        rows,
        lows - model_bounds[rows],
        highs - model_bounds[rows],
        min_overlaps,
    ]
    ends = np.diff(model_bounds)[longer_rows]
    gaps = np.hstack([interior_gaps, [longer_rows, ends, ends + 1, np.ones_like(ends)]])
    rows, *fields = gaps.take(np.argsort(gaps[0], kind="stable"), axis=1)
    bounds = rows.searchsorted(np.arange(len(model_bounds)))
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, _GAP_FIELDS)
    )
