"""Exact substring deduplication with a distributed suffix array.

Suffixes are bucketed by their *anchor*, a minimizer: the smallest hash of a short substring within the
first ``min_bytes``. Suffixes with a common prefix of that length have the same anchor, so a bucket's suffix
array contains every occurrence of its repeats. Adjacent suffixes usually have the same anchor and are
shuffled together as one *excerpt*.

1. Count the anchors and fetch excerpts only for those that occur more than once.
2. Deduplicate the excerpts, so a passage with a billion copies is sorted as if it had two.
3. Split any bucket that is still oversized, using longer anchors.
4. Scan each bucket for repeats that are maximal within its excerpts, and remove all but the first
   occurrence. A longer repeat is fully covered by a chain of these shorter ones.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import bind
from pipekit.llm import arrays
from pipekit.llm.corpus import (
    Stage,
    select_valid_texts,
    staging,
    store,
    deduplicate_by_doc_id,
    text_or_empty,
    join_findings,
)
from pipekit.llm.spans import (
    covered_spans,
    complement_spans,
    collect_spans,
    coalesce_spans,
)
from pipekit.llm.suffix_arrays import DIVERSE, find_repeat_groups

MIN_BYTES = 100
MAX_BUCKET_BYTES = 4 * 2**20

_SUFFIXES_PER_EXCERPT = 256
_EXCERPTS_PER_SCAN = 4000
_CHUNK_BYTES = 2**16
_EXCERPT_KEYS = ("anchor", "digest")
_EXCERPT_SCHEMA = "doc_id bigint, start int, end int, anchor bigint, n_anchors int"
_SCAN_RESULT_SCHEMA = """anchor bigint, digest bigint, first_doc_id bigint, first_start int, is_copy boolean,
                     offset int, n_repeated int, n_removed int"""


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset, and may overlap. Adds the maximal
    ``removed`` spans and the ``kept`` bytes, which may not be valid UTF-8. Null text is treated as empty.
    Rows are deduplicated by id, and rows with a null id keep all their bytes.
    """
    documents = deduplicate_by_doc_id(documents)
    with staging(documents.sparkSession) as stage:
        matches, locations = _scan_buckets(
            select_valid_texts(documents), min_bytes, max_bucket_bytes, stage
        )
        original_removals = matches.filter("n_removed > 0 AND NOT is_copy").selectExpr(
            "first_doc_id AS doc_id", "first_start AS start", "offset", "n_removed"
        )
        # In later copies of an excerpt, the repeat at offset 0 covers all the others.
        copies = locations.join(
            matches.filter("is_copy AND offset = 0"), list(_EXCERPT_KEYS)
        )
        copy_removals = copies.filter(
            "doc_id != first_doc_id OR start != first_start"
        ).select(*original_removals.columns)
        removals = store(
            _merge_occurrence_spans(original_removals.union(copy_removals), "n_removed")
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def remove_spans(text: Column) -> Column:
            segments = F.transform(
                complement_spans(removal["spans"], F.length(text)),
                lambda gap: _span_text(text, gap).cast("string"),
            )
            return F.array_join(segments, "").cast("binary")

        text_bytes = text_or_empty().cast("binary")
        retained_bytes = F.when(removal.isNull(), text_bytes).otherwise(
            bind(text_bytes, remove_spans)
        )
        return {"removed": coalesce_spans(removal["spans"]), "kept": retained_bytes}

    return join_findings(documents, removals, build_output_columns)


def find_maximal_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Return the ``doc_id`` and ``start`` of every occurrence of each maximal (non-extendable) repeat.

    A repeat group is identified by its ``length`` and first occurrence (``first_doc_id``, ``first_start``).
    Suffixes matched by the bucket scan are extended to the end of their repeated span and scanned again.
    Maximal repeats can be nested, so the output is far larger than the input for periodic text or many
    near duplicates. ``remove_repeats`` does not depend on this function.
    """
    texts = select_valid_texts(deduplicate_by_doc_id(documents))
    with staging(documents.sparkSession) as stage:
        matches, locations = _scan_buckets(texts, min_bytes, max_bucket_bytes, stage)
        occurrences = stage(
            locations.join(matches.filter("NOT is_copy"), list(_EXCERPT_KEYS))
        )
        prefixes = occurrences.selectExpr(
            "doc_id", "start + offset AS start", f"start + offset + {min_bytes} AS end"
        )
        prefixes = stage(
            _with_span_text(prefixes, texts, before=_byte_before)
            .withColumn("head", F.xxhash64("text"))
            .drop("text")
        )
        prev_byte_ranges = prefixes.groupBy("head").agg(
            F.min("before").alias("low"), F.max("before").alias("high")
        )
        left_diverse = stage(prev_byte_ranges.filter(f"low != high OR low = {DIVERSE}"))

        starts = (
            prefixes.join(left_diverse, "head", "semi")
            .groupBy("doc_id")
            .agg(F.collect_list("start").alias("starts"))
        )
        suffix_spans_expr = "inline(transform(starts, at -> (at AS start, filter(spans, span -> span.end > at)[0].end AS end)))"
        suffix_spans = starts.join(
            _merge_occurrence_spans(occurrences, "n_repeated"), "doc_id"
        ).selectExpr("doc_id", suffix_spans_expr)
        key_exprs = {
            "anchor": F.xxhash64(F.substring("text", 1, min_bytes)),
            "digest": F.xxhash64("before", "text"),
        }
        suffixes = stage(
            _with_span_text(suffix_spans, texts, before=_byte_before).withColumns(
                key_exprs
            )
        )

        schema = "anchor bigint, digest bigint, first_doc_id bigint, first_start int, length int"
        groups = _deduplicate_excerpts(suffixes, "before").groupBy("anchor")
        members = stage(
            groups.applyInArrow(
                lambda group: _list_repeat_group_members(group, min_bytes), schema
            )
        )
        maximal_repeats = suffixes.join(members, list(_EXCERPT_KEYS))
        return store(
            maximal_repeats.select(
                "first_doc_id", "first_start", "length", "doc_id", "start"
            )
        )


def _scan_buckets(
    texts: DataFrame, min_bytes: int, max_bucket_bytes: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the repeats found in the distinct excerpts, and every location of those excerpts."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    # At an anchor width of min_bytes, each bucket holds a single string and cannot be oversized.
    first_width, *longer_widths = sorted(
        {max(1, min_bytes * thirds // 3 - 1) for thirds in (1, 2)} | {min_bytes}
    )
    excerpts = _find_candidate_excerpts(texts, min_bytes, first_width, stage)
    matches = []
    locations = []
    for next_width in [*longer_widths, None]:
        distinct_excerpts = stage(_deduplicate_excerpts(excerpts))
        bucket_sizes = distinct_excerpts.groupBy("anchor").agg(
            F.sum("n_bytes").alias("n_bytes")
        )
        oversized_buckets = stage(
            bucket_sizes.filter(
                F.col("n_bytes") > max_bucket_bytes if next_width else F.lit(False)
            )
        )
        buckets = (
            distinct_excerpts.join(oversized_buckets, "anchor", "anti")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        matches.append(
            stage(
                buckets.mapInArrow(
                    partial(_scan, min_bytes=min_bytes), _SCAN_RESULT_SCHEMA
                )
            )
        )
        locations.append(excerpts.select(*_EXCERPT_KEYS, "doc_id", "start"))
        if oversized_buckets.isEmpty():
            break
        split_excerpts = partial(
            _split_into_excerpts,
            min_bytes=min_bytes,
            anchor_bytes=next_width,
            with_text=True,
        )
        excerpts_to_split = excerpts.join(oversized_buckets, "anchor", "semi").select(
            "doc_id", "start", "text"
        )
        excerpts = stage(
            _with_digest(
                excerpts_to_split.mapInArrow(
                    split_excerpts, f"{_EXCERPT_SCHEMA}, text binary"
                )
            )
        )
    return reduce(DataFrame.union, matches), reduce(DataFrame.union, locations)


def _find_candidate_excerpts(
    texts: DataFrame, min_bytes: int, anchor_bytes: int, stage: Stage
) -> DataFrame:
    """Return the excerpts whose anchor occurs more than once, since only these can contain a repeat."""
    split_texts = partial(
        _split_into_excerpts,
        min_bytes=min_bytes,
        anchor_bytes=anchor_bytes,
        with_text=False,
    )
    with staging(texts.sparkSession) as temp_stage:
        excerpt_spans = temp_stage(
            texts.withColumn("start", F.lit(0)).mapInArrow(split_texts, _EXCERPT_SCHEMA)
        )
        anchor_counts = excerpt_spans.groupBy("anchor").agg(
            F.sum("n_anchors").alias("n_anchors")
        )
        repeated_anchors = temp_stage(
            anchor_counts.filter("n_anchors > 1").select("anchor")
        )
        candidates = temp_stage(
            excerpt_spans.drop("n_anchors").join(
                repeated_anchors.hint("shuffle_hash"), "anchor", "semi"
            )
        )
        return stage(_with_digest(_with_span_text(candidates, texts)))


def _split_into_excerpts(
    batches: Iterator[pa.RecordBatch],
    min_bytes: int,
    anchor_bytes: int,
    with_text: bool,
) -> Iterator[pa.RecordBatch]:
    """Split texts into excerpts with one anchor each. ``start`` is each text's offset within its document."""
    for batch in arrays.split_text_batches(batches, _CHUNK_BYTES):
        data, bounds = arrays.to_byte_buffer(batch["text"])
        hashes = _substring_hashes(data, anchor_bytes)
        anchors = arrays.window_minima(hashes, min_bytes - anchor_bytes + 1)
        suffix_ends = np.maximum(bounds[1:] - min_bytes + 1, bounds[:-1])
        run_bounds = np.unique(
            np.concatenate([arrays.run_bounds(anchors), bounds, suffix_ends])
        )
        n_excerpts = -(-np.diff(run_bounds) // _SUFFIXES_PER_EXCERPT)
        starts = (
            np.repeat(run_bounds[:-1], n_excerpts)
            + arrays.concat_ranges(0 * n_excerpts, n_excerpts) * _SUFFIXES_PER_EXCERPT
        )
        ends = np.append(starts[1:], run_bounds[-1])[: len(starts)]
        row_ids = np.searchsorted(bounds, starts, "right") - 1
        starts, ends, row_ids = np.stack([starts, ends, row_ids])[
            :, starts < suffix_ends[row_ids]
        ]

        # Count an anchor twice if it recurs within its excerpt, since the excerpt may contain an internal repeat.
        anchor_entry_offsets = np.flatnonzero(
            hashes[min_bytes - anchor_bytes :] == anchors
        )
        has_repeated_anchor = np.searchsorted(
            anchor_entry_offsets, ends
        ) > np.searchsorted(anchor_entry_offsets, starts, "right")
        doc_offsets = batch["start"].to_numpy()[row_ids] + starts - bounds[row_ids]
        lengths = ends - starts + min_bytes - 1
        columns = {
            "doc_id": batch["doc_id"].take(row_ids),
            "start": doc_offsets.astype(np.int32),
            "end": (doc_offsets + lengths).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "n_anchors": has_repeated_anchor + np.int32(1),
        }
        if with_text:
            columns["text"] = arrays.to_binary_array(
                data[arrays.concat_ranges(starts, lengths)],
                arrays.lengths_to_bounds(lengths),
            )
        yield pa.record_batch(columns)


def _scan(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each suffix in a repeat group, find its longest repeat and its longest with an earlier occurrence.

    A duplicated excerpt is included twice: once for its first occurrence and once for all later copies.
    """
    for batch in arrays.rebatch_by_key(batches, ["anchor"], _EXCERPTS_PER_SCAN):
        batch = batch.sort_by(
            [("first_doc_id", "ascending"), ("first_start", "ascending")]
        )
        data, bounds = arrays.to_byte_buffer(batch["text"])
        has_copies = batch["n_copies"].to_numpy() > 1
        starts, row_ids, prev_bytes = _find_candidate_suffixes(
            data, bounds, has_copies, min_bytes
        )
        is_copy = np.arange(len(row_ids) + has_copies[row_ids].sum()) >= len(row_ids)
        starts, row_ids, prev_bytes = (
            np.append(column, column[has_copies[row_ids]])
            for column in (starts, row_ids, prev_bytes)
        )

        text = data.tobytes()
        suffixes = [
            text[start:end]
            for start, end in zip(starts.tolist(), bounds[row_ids + 1].tolist())
        ]
        n_repeated = [0] * len(suffixes)
        n_removed = [0] * len(suffixes)
        for length, occurrences in find_repeat_groups(
            suffixes, prev_bytes.tolist(), min_bytes
        ):
            first_occurrence = min(occurrences)
            for suffix_id in occurrences:
                n_repeated[suffix_id] = n_repeated[suffix_id] or length
                if suffix_id != first_occurrence:
                    n_removed[suffix_id] = n_removed[suffix_id] or length

        excerpt_cols = {
            name: batch[name].take(row_ids)
            for name in (*_EXCERPT_KEYS, "first_doc_id", "first_start")
        }
        match_cols = {
            "offset": starts - bounds[row_ids],
            "n_repeated": n_repeated,
            "n_removed": n_removed,
        }
        match_cols = {
            name: np.asarray(values, np.int32) for name, values in match_cols.items()
        }
        yield pa.record_batch(
            {**excerpt_cols, "is_copy": is_copy, **match_cols}
        ).filter(match_cols["n_repeated"] > 0)


def _find_candidate_suffixes(
    data: np.ndarray, bounds: np.ndarray, has_copies: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, excerpt index and preceding byte of each suffix that may start a maximal repeat.

    A prefix that is unique, or always preceded by the same byte, cannot start a maximal repeat.
    """
    n_suffixes = np.diff(bounds) - min_bytes + 1
    starts = arrays.concat_ranges(bounds[:-1], n_suffixes)
    row_ids = np.repeat(np.arange(len(n_suffixes)), n_suffixes)
    prev_bytes = np.where(
        starts == bounds[row_ids], np.int16(DIVERSE), data[starts - 1]
    )
    prefix_hashes = _substring_hashes(data, min_bytes)[starts]
    order = np.argsort(prefix_hashes)
    group_bounds = arrays.run_bounds(prefix_hashes[order])
    min_prev, max_prev = (
        ufunc.reduceat(prev_bytes[order], group_bounds[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    is_repeated = (np.diff(group_bounds) > 1) | has_copies[
        row_ids[order[group_bounds[:-1]]]
    ]
    candidates = np.sort(
        order[
            np.repeat(
                is_repeated & ((min_prev != max_prev) | (min_prev == DIVERSE)),
                np.diff(group_bounds),
            )
        ]
    )
    return starts[candidates], row_ids[candidates], prev_bytes[candidates]


def _list_repeat_group_members(suffixes: pa.Table, min_bytes: int) -> pa.Table:
    """Return one row for each distinct suffix in each repeat group."""
    suffixes = suffixes.sort_by(
        [("first_doc_id", "ascending"), ("first_start", "ascending")]
    )
    n_distinct = len(suffixes)
    with_copies = pa.concat_tables(
        [suffixes, suffixes.filter(suffixes["n_copies"].to_numpy() > 1)]
    )
    groups = find_repeat_groups(
        with_copies["text"].to_pylist(), with_copies["before"].to_pylist(), min_bytes
    )
    members = [np.empty((3, 0), np.int32)]
    for length, occurrences in groups:
        distinct_ids = np.array(
            [suffix_id for suffix_id in occurrences if suffix_id < n_distinct]
        )
        members.append(
            np.stack(
                np.broadcast_arrays(distinct_ids, distinct_ids.min(), length)
            ).astype(np.int32)
        )
    row_ids, first_row_ids, lengths = np.hstack(members)
    key_cols = {name: suffixes[name].take(row_ids) for name in _EXCERPT_KEYS}
    first_occurrence_cols = {
        name: suffixes[name].take(first_row_ids)
        for name in ("first_doc_id", "first_start")
    }
    return pa.table({**key_cols, **first_occurrence_cols, "length": lengths})


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    byte_hashes = arrays.mix64(
        np.arange(1, 257, dtype=np.uint64) + np.uint64(256 * width)
    )
    return arrays.window_hashes(byte_hashes.take(data), width)


def _deduplicate_excerpts(excerpts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per distinct excerpt, with its first location and occurrence count."""
    first_location = F.min(
        F.struct(
            F.col("doc_id").alias("first_doc_id"), F.col("start").alias("first_start")
        )
    )
    deduplicated = excerpts.groupBy(*_EXCERPT_KEYS, "text", *extra_keys).agg(
        first_location.alias("first"), F.count("*").alias("n_copies")
    )
    return deduplicated.select("*", "first.*", F.length("text").alias("n_bytes")).drop(
        "first"
    )


def _with_span_text(
    spans: DataFrame, texts: DataFrame, **extra_cols: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add the ``text`` between ``start`` and ``end``, plus ``extra_cols`` computed from the full text and the span."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct(*spans.drop("doc_id").columns)).alias("spans")
    )

    def enrich_span(text: Column, span: Column) -> Column:
        extractors = {"text": _span_text, **extra_cols}
        return reduce(
            lambda acc, name: acc.withField(name, extractors[name](text, span)),
            extractors,
            span,
        )

    enriched_spans = bind(
        F.col("text").cast("binary"),
        lambda text: F.transform("spans", lambda span: enrich_span(text, span)),
    )
    return texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id").select(
        "doc_id", F.inline(enriched_spans)
    )


def _with_digest(excerpts: DataFrame) -> DataFrame:
    return excerpts.select(
        "anchor", F.xxhash64("text").alias("digest"), "doc_id", "start", "text"
    )


def _merge_occurrence_spans(occurrences: DataFrame, length_col: str) -> DataFrame:
    """Merge the byte ranges covered by the occurrences into one ``spans`` array per document."""
    spans = occurrences.selectExpr(
        "doc_id", "start + offset AS start", f"start + offset + {length_col} AS end"
    )
    return spans.groupBy("doc_id").agg(covered_spans(collect_spans()).alias("spans"))


def _span_text(text: Column, span: Column) -> Column:
    return F.substr(text, span["start"] + 1, span["end"] - span["start"])


def _byte_before(text: Column, span: Column) -> Column:
    prev_byte = F.substr(text, span["start"], F.lit(1))
    return F.when(
        span["start"] > 0, F.conv(F.hex(prev_byte), 16, 10).cast("int")
    ).otherwise(DIVERSE)
