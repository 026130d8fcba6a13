"""Near-duplicate passage detection across documents, using MinHash over compact windows.

For a given hash function, the Cartesian tree of a document's shingle hashes has the minimum at its root.
All passages that lie within a node's subtree and contain the node share its min-hash, so one *compact
window* represents them all (Feng and Deng, *Allign*, 2021). A document of ``n`` words has only about
``2 n / passage length`` compact windows.

1. Windows are joined on min-hash (see ``bundles``), each with the earliest few postings of that min-hash.
2. For each pair of documents, an interval join finds the ranges where enough hash functions agree.
3. In those ranges, passages of every length are compared by shingle Jaccard similarity (see ``alignment``).

A *candidate span* is a part of a document, given as the range of word offsets at which its minimum-length
passages start. A *posting* is an occurrence of a min-hash or shingle in a document.

A min-hash is a *hot key* (``is_crowded``) if it has too many postings to join them all pairwise. Every
passage with a hot key also goes through an exact search, so capping the postings costs no recall.
Identical passages are matched by content hash. Unresolved passages are then joined with the postings of
their rarest shingles (see ``prefix_filter``), skipping any posting for which an earlier one is at least as
good a match (see ``outlines``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import bind
from pipekit.llm import arrays, outlines, prefix_filter
from pipekit.llm.alignment import find_aligned_spans, find_similar_spans
from pipekit.llm.bundles import (
    BUNDLE_BYTES,
    exchange_by_key,
    build_records,
    unpack_records,
)
from pipekit.llm.corpus import (
    Stage,
    select_valid_texts,
    staging,
    store,
    deduplicate_by_doc_id,
    join_findings,
)
from pipekit.llm.prefix_filter import (
    EXCERPT_SCHEMA,
    SHINGLE_BYTES,
    split_excerpt_batches,
    find_unresolved_spans,
    unpack_shingles,
)
from pipekit.llm.spans import (
    covered_spans,
    complement_spans,
    collect_spans,
    coalesce_spans,
)
from pipekit.operators.ranking import top_n

_WORD_WITH_SPACE_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_POSTING_DTYPE = np.dtype([*_WINDOW_DTYPE.descr, ("is_crowded", "?")])
_BUNDLE_SCHEMA = "bundle bigint, n_keys bigint, windows binary"
_CANDIDATE_SPAN_SCHEMA = (
    "doc_id bigint, source_id bigint, owner bigint, start int, end int"
)
_MATCH_SCHEMA = "doc_id bigint, source_id bigint, start int, end int"
_BLOCK_SCHEMA = (
    "owner bigint, block int, block_start int, block_end int, shingles binary"
)
_ORDER_COLUMNS = ("doc_id", "start")
_PAIR_KEY_COLUMNS = ("doc_id", "source_id")
_STARTS_PER_BLOCK = 512
_SHINGLES_PER_STEP = 100_000
# Shingles are copied for every pair. To limit disk usage, verify pairs in passes of this multiple of the total block size.
_COPIES_PER_PASS = 4
_MIN_SHINGLES_PER_WAVE = 2**26
# A passage needs only one match, so try this many postings of a shingle before joining with all of them.
_HOLDERS_TRIED_FIRST = 16


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and tuning parameters for duplicate passage detection.

    A passage has at least ``passage_words`` words. It is a duplicate if an earlier document has a passage
    whose shingle Jaccard similarity and relative length are both at least ``min_similarity``. Matches are
    trimmed to their first and last shared shingle to exclude unrelated neighbouring words, so a reported
    span can be slightly shorter than ``passage_words``. New words between two verbatim passages are also
    excluded, rather than treated as an edit, unless the source has both passages in the same order.

    :param n_hashes: number of hash functions, of which ``min_agreeing`` must agree. The defaults give 98%
        candidate recall at a similarity of 0.8.
    :param n_holders: how many of a min-hash's earliest windows each later window is joined with. Min-hashes
        with more fall back to the exact search.
    """

    passage_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 6
    min_agreeing: int = 3
    n_holders: int = 3

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.passage_words
            and 0 < self.min_agreeing <= self.n_hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and min_agreeing must be 1 to n_hashes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.passage_words - self.shingle_words + 1


def find_duplicate_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the word spans ``[start, end)`` of each ``doc_id`` that duplicate the earlier document ``source_id``.

    Words are split on ASCII whitespace, indexed from zero and compared with A to Z lowercased. Spans
    with different sources may overlap. Null, empty and short texts have no passages. Rows are
    deduplicated by id, and rows with a null id are skipped.
    """
    return _find_duplicate_spans(
        select_valid_texts(deduplicate_by_doc_id(documents)), search
    )


def remove_duplicate_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the words reported by ``find_duplicate_passages``, and their trailing whitespace, from each ``text``.

    Adds ``removed``, the merged word spans, and ``source_ids``, the sorted ids of their sources. Null
    texts stay null. Rows are deduplicated by id, and rows with a null id pass through unchanged.

    ``source_ids`` contains a verified source for every removed word, but not every similar earlier document:
    the search for a passage stops once all its words are matched.
    """
    documents = deduplicate_by_doc_id(documents)
    matches_by_doc = _find_duplicate_spans(
        select_valid_texts(documents), search
    ).groupBy("doc_id")
    source_ids = F.sort_array(F.collect_set("source_id"))
    removals = store(
        matches_by_doc.agg(
            covered_spans(collect_spans()).alias("spans"),
            source_ids.alias("source_ids"),
        )
    )

    def apply_removal(removal: Column) -> dict[str, Column]:
        def join_remaining_words(words: Column) -> Column:
            gaps = complement_spans(removal["spans"], F.size(words))
            parts = F.transform(
                gaps,
                lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
            )
            return F.array_join(F.flatten(parts), "")

        words = F.regexp_extract_all("text", F.lit(_WORD_WITH_SPACE_PATTERN), 0)
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(
                bind(words, join_remaining_words)
            ),
            "removed": coalesce_spans(removal["spans"]),
            "source_ids": F.coalesce(removal["source_ids"], F.array()),
        }

    return join_findings(documents, removals, apply_removal)


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the ``low``, ``root`` and ``high`` indices of each row's Cartesian subtrees that span at least ``width``.

    The trees of all rows are built together, level by level. Ties are broken by a multiplicative hash of
    the index, which keeps a tree shallow even over a run of equal hashes.
    """
    modulus = 2 ** len(hashes).bit_length()
    multiplier = int(modulus * 0.618) | 1
    index_mask = np.uint64(modulus - 1)
    keys = (
        hashes & ~index_mask
        | np.arange(len(hashes), dtype=np.uint64) * np.uint64(multiplier) & index_mask
    )
    keys = np.append(keys, np.uint64(0))
    nodes = [np.empty((3, 0), np.int64)]
    subtrees = np.stack([bounds[:-1], bounds[1:]], axis=1)
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        min_keys = np.minimum.reduceat(keys, subtrees.ravel())[::2]
        roots = (
            min_keys * np.uint64(pow(multiplier, -1, modulus)) & index_mask
        ).astype(np.int64)
        lows, highs = subtrees.T
        nodes.append(np.stack([lows, roots, highs]))
        subtrees = np.stack([lows, roots, roots + 1, highs], axis=1).reshape(-1, 2)
    nodes = np.hstack(nodes)
    return nodes[:, np.argsort(nodes[1])]


def _find_duplicate_spans(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    with staging(texts.sparkSession) as stage:
        candidates, hot_key_spans = _generate_candidates(texts, search, stage)
        with staging(texts.sparkSession) as temp_stage:
            candidate_texts = _with_spans(texts, candidates)
            blocks = temp_stage(
                candidate_texts.mapInArrow(
                    lambda batches: _split_into_blocks(
                        _extract_excerpts(batches, search), search
                    ),
                    _BLOCK_SCHEMA,
                )
            )
            matches = _verify_candidates(candidates, blocks, None, search, stage)
        if not hot_key_spans.isEmpty():
            matches = _add_remaining_duplicates(
                matches, _with_spans(texts, hot_key_spans), search, stage
            )
        return store(_merge_spans(matches, "doc_id", "source_id"))


def _generate_candidates(
    texts: DataFrame, search: PassageSearchConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate spans of document pairs, and the hot-key spans, whose candidates may be incomplete."""
    with staging(texts.sparkSession) as temp_stage:
        bundles = temp_stage(
            texts.mapInArrow(
                partial(_build_window_bundles, search=search), _BUNDLE_SCHEMA
            )
        )
        steps = (
            partial(step, search=search)
            for step in (
                _earliest_windows,
                _get_earliest_postings,
                _generate_candidate_spans,
            )
        )
        spans = exchange_by_key(bundles, *steps, _CANDIDATE_SPAN_SCHEMA, stage)
    return spans.filter(F.isnotnull("source_id")), spans.filter(F.isnull("source_id"))


def _add_remaining_duplicates(
    matches: DataFrame,
    hot_key_texts: DataFrame,
    search: PassageSearchConfig,
    stage: Stage,
) -> DataFrame:
    """Add every duplicate passage in ``hot_key_texts`` that ``matches`` does not fully cover yet."""
    with staging(matches.sparkSession) as temp_stage:
        duplicate_excerpts, originals = _split_exact_duplicates(
            hot_key_texts, search, stage, temp_stage
        )
        dense_excerpts = prefix_filter.find_dense_excerpts(
            originals, search.width, search.min_similarity, stage
        )

    content_hashes = prefix_filter.hash_passage_contents(dense_excerpts, search.width)
    content_hashes = content_hashes.withColumn(
        "end", F.col("start") + search.passage_words
    )
    exact_matches = stage(
        _merge_spans(
            _find_exact_duplicates(content_hashes, stage), "doc_id", "source_id"
        )
    )
    matches = matches.union(duplicate_excerpts).union(exact_matches)

    blocks = stage(
        dense_excerpts.drop("facts").mapInArrow(
            partial(_split_into_blocks, search=search), _BLOCK_SCHEMA
        )
    )
    compared_pairs = None
    # Shingles below the second level are rare enough that the first round covers all their postings.
    for min_level in (0, (_HOLDERS_TRIED_FIRST + 1).bit_length()):
        resolved_spans = stage(_get_resolved_spans(matches, search))
        probes = stage(
            prefix_filter.generate_probes(
                dense_excerpts,
                resolved_spans,
                min_level,
                search.width,
                search.min_similarity,
            )
        )
        if probes.isEmpty():
            break
        if compared_pairs is None:
            compared_pairs = stage(
                _find_initial_pairs(probes, dense_excerpts, search, stage)
            )
        else:
            pairs = outlines.find_probe_pairs(
                probes,
                dense_excerpts,
                min_level,
                search.width,
                search.min_similarity,
                stage,
            )
            compared_pairs = stage(pairs.subtract(compared_pairs))
        matches = matches.union(
            _verify_candidates(
                stage(_collect_pair_spans(compared_pairs)),
                blocks,
                resolved_spans,
                search,
                stage,
            )
        )
    return matches


def _split_exact_duplicates(
    texts: DataFrame,
    search: PassageSearchConfig,
    stage_duplicates: Stage,
    stage_originals: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of excerpts identical to one in an earlier document, and bundles of the remaining excerpts."""
    with staging(texts.sparkSession) as temp_stage:
        excerpts = temp_stage(
            texts.mapInArrow(partial(_extract_excerpts, search=search), EXCERPT_SCHEMA)
        )
        end = (
            F.col("start")
            + (F.length("shingles") / SHINGLE_BYTES).cast("int")
            + search.shingle_words
            - 1
        )
        excerpt_hashes = temp_stage(
            excerpts.select(
                "doc_id",
                "start",
                end.alias("end"),
                F.xxhash64("shingles").alias("content"),
            )
        )
        duplicates = stage_duplicates(
            _find_exact_duplicates(excerpt_hashes, temp_stage)
        )
        originals = excerpts.join(
            duplicates.hint("shuffle_hash"), ["doc_id", "start"], "anti"
        )
        return duplicates, stage_originals(prefix_filter.bundle_excerpts(originals))


def _get_resolved_spans(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return each document's ``spans`` of shingles that consist entirely of matched words."""

    def to_shingle_span(word_span: Column) -> Column:
        return word_span.withField("end", word_span["end"] - search.shingle_words + 1)

    return matches.groupBy("doc_id").agg(
        F.transform(covered_spans(collect_spans()), to_shingle_span).alias("spans")
    )


def _find_initial_pairs(
    probes: DataFrame,
    dense_excerpts: DataFrame,
    search: PassageSearchConfig,
    stage: Stage,
) -> DataFrame:
    """Pair each probe's span with the first few postings of its shingle, keeping only earlier documents."""
    index = prefix_filter.index_shingles(dense_excerpts, search.width)
    postings = index.join(
        probes.select("shingle").distinct().hint("shuffle_hash"), "shingle", "semi"
    )
    postings = stage(top_n(postings, ["shingle"], _ORDER_COLUMNS, _HOLDERS_TRIED_FIRST))
    sources = postings.selectExpr(
        "shingle", "doc_id AS source_id", "start AS source_start", "end AS source_end"
    )
    return (
        probes.join(sources, "shingle")
        .filter("source_id < doc_id")
        .drop("shingle")
        .distinct()
    )


def _collect_pair_spans(pairs: DataFrame) -> DataFrame:
    """Return the merged candidate spans for each side (``owner``) of each document pair."""
    unpivot_expr = "stack(2, doc_id, start, end, source_id, source_start, source_end) AS (owner, start, end)"
    return _merge_spans(
        pairs.selectExpr("doc_id", "source_id", unpivot_expr),
        "doc_id",
        "source_id",
        "owner",
    )


def _build_window_bundles(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Pack windows into one row per group of whole documents. A window's span covers its passages of all lengths."""
    for batch in arrays.split_text_batches(batches, BUNDLE_BYTES):
        if windows := b"".join(
            chunk.tobytes() for chunk in _generate_windows(batch, search)
        ):
            n_keys = len(windows) // _WINDOW_DTYPE.itemsize
            yield pa.record_batch(
                {
                    "bundle": batch["doc_id"][:1],
                    "n_keys": [n_keys],
                    "windows": [windows],
                }
            )


def _generate_windows(
    texts: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[np.ndarray]:
    for batch in arrays.split_text_batches([texts]):
        shingles, bounds = arrays.shingle_hashes(batch["text"], search.shingle_words)
        for salt in _generate_salts(search.n_hashes):
            hashes = arrays.mix64(shingles ^ salt)
            lows, roots, highs = compact_windows(hashes, bounds, search.width)
            rows = np.searchsorted(bounds, roots, "right") - 1
            starts = lows - bounds[rows]
            ends = highs - search.width + 1 - bounds[rows]
            # Min-hashes skew towards small values, so rehash them to spread them across all buckets.
            yield _merge_adjacent_windows(
                arrays.mix64(hashes[roots]),
                batch["doc_id"].to_numpy()[rows],
                starts,
                ends,
            )


def _merge_adjacent_windows(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge a document's adjacent windows that share a key, regardless of how ties were broken."""
    run_starts = arrays.run_bounds(keys, doc_ids)[:-1]
    starts = np.minimum.reduceat(starts, run_starts)
    ends = np.maximum.reduceat(ends, run_starts)
    return build_records(
        _WINDOW_DTYPE, keys[run_starts], doc_ids[run_starts], starts, ends
    )


def _order_by_key_and_position(
    windows: np.ndarray, max_unsorted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by key and the group bounds. Groups larger than ``max_unsorted`` are sorted earliest first."""
    order = np.argsort(windows["key"])
    bounds = arrays.run_bounds(windows["key"][order])
    needs_tiebreak = np.repeat(np.diff(bounds) > max_unsorted, np.diff(bounds))
    tied_windows = windows.take(order[needs_tiebreak])
    order[needs_tiebreak] = order[needs_tiebreak][
        np.lexsort([tied_windows[name] for name in reversed(_WINDOW_DTYPE.names)])
    ]
    return order, bounds


def _earliest_windows(
    bundle: pa.RecordBatch, search: PassageSearchConfig
) -> np.ndarray:
    """Return just enough of a bundle's windows per min-hash to find its earliest postings and detect a hot key."""
    windows = unpack_records(bundle["windows"], _WINDOW_DTYPE)[0]
    max_per_key = search.n_holders + 2
    order, bounds = _order_by_key_and_position(windows, max_per_key)
    return windows.take(
        order[
            arrays.concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), max_per_key))
        ]
    )


def _get_earliest_postings(
    packed: pa.Array, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest postings of each min-hash for every bundle that has a later window or needs the hot-key flag."""
    windows, row_bounds = unpack_records(packed, _WINDOW_DTYPE)
    order, bounds = _order_by_key_and_position(windows, 1)
    key_indices = arrays.row_indices(bounds)
    rows = arrays.row_indices(row_bounds)[order]
    sizes = np.diff(bounds)
    last_indices = np.flatnonzero(sizes[key_indices] > 1)[::-1]
    last_indices = last_indices[
        arrays.previous_occurrence_indices(
            key_indices[last_indices] * len(packed) + rows[last_indices]
        )
        < 0
    ]
    # With at most n_holders + 1 windows, all windows of a min-hash are still joined pairwise.
    is_hot_key = sizes[key_indices[last_indices]] > search.n_holders + 1
    group_starts = bounds[key_indices[last_indices]]
    n_postings = np.where(
        is_hot_key,
        search.n_holders,
        np.minimum(last_indices - group_starts, search.n_holders),
    )
    postings = windows.take(order[arrays.concat_ranges(group_starts, n_postings)])
    answers = build_records(
        _POSTING_DTYPE,
        *(postings[name] for name in _WINDOW_DTYPE.names),
        np.repeat(is_hot_key, n_postings),
    )
    return answers, np.repeat(rows[last_indices], n_postings)


def _generate_candidate_spans(
    bundle: pa.RecordBatch, answers: pa.Array, search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the hot-key spans with a null ``source_id``, then the candidate spans where enough min-hashes agree."""
    windows = unpack_records(bundle["windows"], _WINDOW_DTYPE)[0]
    postings = unpack_records(answers, _POSTING_DTYPE)[0]
    postings = postings.take(arrays.grouping_order(postings["key"]))
    bounds = arrays.run_bounds(postings["key"])
    key_indices = arrays.index_of(windows["key"], postings["key"][bounds[:-1]])
    windows = windows.compress(key_indices >= 0)
    group_starts = bounds[key_indices[key_indices >= 0]]
    n_postings = np.diff(bounds)[key_indices[key_indices >= 0]]
    doc_ids, doc_indices = np.unique(windows["doc_id"], return_inverse=True)

    is_hot_key = postings["is_crowded"][group_starts]
    owners, span_columns = _find_overlaps(
        doc_indices[is_hot_key], windows.compress(is_hot_key), 1
    )
    ids = {"doc_id": doc_ids[owners], "source_id": pa.nulls(len(owners), pa.int64())}
    yield pa.record_batch({**ids, "owner": ids["doc_id"], **span_columns})

    source_ids, source_indices = np.unique(postings["doc_id"], return_inverse=True)
    window_indices = np.repeat(np.arange(len(windows)), n_postings)
    posting_indices = arrays.concat_ranges(group_starts, n_postings)
    pair_keys, pair_indices, pair_counts = np.unique(
        (doc_indices[window_indices] << 32) + source_indices[posting_indices],
        return_inverse=True,
        return_counts=True,
    )
    ids = pa.record_batch(
        {"doc_id": doc_ids[pair_keys >> 32], "source_id": source_ids[pair_keys % 2**32]}
    )
    is_candidate = (pair_counts[pair_indices] >= search.min_agreeing) & (
        postings["doc_id"][posting_indices] < windows["doc_id"][window_indices]
    )
    sides = (
        windows.take(window_indices[is_candidate]),
        postings.take(posting_indices[is_candidate]),
    )
    sides = [
        _find_overlaps(pair_indices[is_candidate], side, search.min_agreeing)
        for side in sides
    ]
    for owner, (side_pairs, span_columns), (other_side_pairs, _) in zip(
        ids.column_names, sides, reversed(sides)
    ):
        pair_ids = ids.take(side_pairs)
        candidates = pa.record_batch(
            {
                **dict(zip(pair_ids.column_names, pair_ids.columns)),
                "owner": pair_ids[owner],
                **span_columns,
            }
        )
        yield candidates.filter(np.isin(side_pairs, other_side_pairs))


def _find_overlaps(
    groups: np.ndarray, windows: np.ndarray, min_depth: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the group, ``start`` and ``end`` of each span where at least ``min_depth`` windows of a group overlap."""
    starts, ends = arrays.find_covered_intervals(
        (groups << 32) + windows["start"], (groups << 32) + windows["end"], min_depth
    )
    return starts >> 32, {
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _with_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each text with its merged candidate ``spans``, dropping texts that have none."""
    spans_by_doc = (
        candidates.select("owner", "start", "end")
        .distinct()
        .groupBy(F.col("owner").alias("doc_id"))
    )
    return texts.join(
        spans_by_doc.agg(covered_spans(collect_spans()).alias("spans")).hint(
            "shuffle_hash"
        ),
        "doc_id",
    )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the shingle hashes of the passages that start in each of the texts' ``spans``."""
    for batch in arrays.split_text_batches(batches):
        words, bounds = arrays.split_words(batch["text"].cast(pa.string()))
        rows, starts, ends = arrays.flatten_struct_lists(batch["spans"])
        n_words = ends - starts + search.passage_words - 1
        n_shingles = ends - starts + search.width - 1
        hashes = arrays.word_hashes(
            words.take(arrays.concat_ranges(bounds[rows] + starts, n_words))
        )
        positions = arrays.concat_ranges(
            arrays.lengths_to_bounds(n_words)[:-1], n_shingles
        )
        shingles = arrays.mix64(
            arrays.window_hashes(hashes, search.shingle_words)[positions]
        )
        shingles = arrays.to_binary_array(
            shingles, arrays.lengths_to_bounds(n_shingles)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "shingles": shingles,
            }
        )


def _split_into_blocks(
    excerpts: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Split excerpts into blocks to limit the row size in joins."""
    for batch in split_excerpt_batches(excerpts):
        (shingles, bounds), starts = (
            unpack_shingles(batch["shingles"]),
            batch["start"].to_numpy(),
        )
        shifts = bounds[:-1] - starts
        ends = starts + np.diff(bounds) - search.width + 1
        n_blocks = (ends - 1) // _STARTS_PER_BLOCK - starts // _STARTS_PER_BLOCK + 1
        block_ids = arrays.concat_ranges(starts // _STARTS_PER_BLOCK, n_blocks)
        rows, starts, ends = np.repeat(
            [np.arange(len(batch)), starts, ends], n_blocks, axis=1
        )
        starts, ends = np.clip(
            [starts, ends],
            block_ids * _STARTS_PER_BLOCK,
            (block_ids + 1) * _STARTS_PER_BLOCK,
        )

        sizes = ends - starts + search.width - 1
        shingles = arrays.to_binary_array(
            shingles[arrays.concat_ranges(shifts[rows] + starts, sizes)],
            arrays.lengths_to_bounds(sizes),
        )
        block_columns = dict(
            zip(
                ("block", "block_start", "block_end"),
                np.array([block_ids, starts, ends], np.int32),
            )
        )
        yield pa.record_batch(
            {"owner": batch["doc_id"].take(rows), **block_columns, "shingles": shingles}
        )


def _with_shingles(
    candidates: DataFrame, blocks: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Add each span's ``shingles``, one part per ``block``. Parts keep the span's ``start`` and do not overlap."""
    block_ids = F.expr(
        f"explode(sequence(int(start div {_STARTS_PER_BLOCK}), int((end - 1) div {_STARTS_PER_BLOCK})))"
    )
    start = F.greatest("start", "block_start")
    end = F.least("end", "block_end")
    n_overlapping = F.when(start > F.col("start"), search.width - 1).otherwise(0)
    offset = start - F.col("block_start") + n_overlapping
    n_shingles = end - start + search.width - 1 - n_overlapping
    shingles = F.substr(
        "shingles", SHINGLE_BYTES * offset + 1, SHINGLE_BYTES * n_shingles
    )
    parts = (
        candidates.withColumn("block", block_ids)
        .join(blocks, ["owner", "block"])
        .filter(start < end)
    )
    return parts.withColumn("shingles", shingles).drop(
        "block_start", "block_end", "end"
    )


def _verify_candidates(
    candidates: DataFrame,
    blocks: DataFrame,
    resolved_spans: DataFrame | None,
    search: PassageSearchConfig,
    stage: Stage,
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.row_slices(
                batch["n_bytes"].to_numpy(), SHINGLE_BYTES * _SHINGLES_PER_STEP
            ):
                yield _verify_pairs(batch[row_slice], search)

    def count_shingles(df: DataFrame, start_col: str, end_col: str) -> int:
        return (
            df.agg(F.sum(F.col(end_col) - F.col(start_col) + search.width - 1)).first()[
                0
            ]
            or 0
        )

    shingles_per_pass = max(
        _COPIES_PER_PASS * count_shingles(blocks, "block_start", "block_end"),
        _MIN_SHINGLES_PER_WAVE,
    )
    n_passes = count_shingles(candidates, "start", "end") // shingles_per_pass + 1
    buckets = (
        candidates.filter(F.pmod(F.xxhash64(*_PAIR_KEY_COLUMNS), n_passes) == bucket)
        for bucket in range(n_passes)
    )
    matches = [
        stage(
            _build_comparison_pairs(bucket, blocks, resolved_spans, search).mapInArrow(
                verify_batches, _MATCH_SCHEMA
            )
        )
        for bucket in buckets
    ]
    return reduce(DataFrame.union, matches)


def _build_comparison_pairs(
    candidates: DataFrame,
    blocks: DataFrame,
    resolved_spans: DataFrame | None,
    search: PassageSearchConfig,
) -> DataFrame:
    """Build one row per document pair, with both sides' shingle ``parts`` and the later document's resolved ``spans``."""
    part = F.struct(
        (F.col("owner") == F.col("doc_id")).alias("is_own"),
        "start",
        "block",
        "shingles",
    )
    pairs = (
        _with_shingles(candidates, blocks, search)
        .repartition(*_PAIR_KEY_COLUMNS)
        .groupBy(*_PAIR_KEY_COLUMNS)
    )
    pairs = pairs.agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("shingles")).alias("n_bytes"),
    )
    if resolved_spans is None:
        return pairs.withColumn("spans", coalesce_spans(F.lit(None)))
    # Join on the pair key to avoid reshuffling the shingles.
    spans = (
        candidates.select(*_PAIR_KEY_COLUMNS).distinct().join(resolved_spans, "doc_id")
    )
    return pairs.join(spans.hint("shuffle_hash"), list(_PAIR_KEY_COLUMNS), "left")


def _verify_pairs(pairs: pa.RecordBatch, search: PassageSearchConfig) -> pa.RecordBatch:
    """Return the spans of each pair's target (later) document that have an identical or similar passage in its source."""
    width = search.width
    part_pair_indices = (
        pairs["parts"].value_parent_indices().to_numpy().astype(np.int64)
    )
    is_target, offsets, _, shingles = pairs["parts"].flatten().flatten()
    shingles, bounds = unpack_shingles(shingles)
    keys = (
        part_pair_indices,
        is_target.to_numpy(zero_copy_only=False),
        offsets.to_numpy(),
    )
    first_parts = arrays.run_bounds(*keys)
    bounds = bounds[first_parts]
    pair_indices, is_target, offsets = (key[first_parts[:-1]] for key in keys)
    shifts = (pair_indices << 32) + offsets - bounds[:-1]
    pair_indices = np.repeat(pair_indices, np.diff(bounds))
    is_target = np.repeat(is_target, np.diff(bounds))
    # Salt each shingle with its pair index so that it only matches within the same pair.
    salted_shingles = arrays.mix64(shingles + pair_indices.view(np.uint64))
    prev_indices = arrays.previous_occurrence_indices(salted_shingles)
    # A pair's source shingles precede its target shingles, so a shared shingle first occurs in the source.
    first_indices = arrays.first_occurrence_indices(prev_indices)
    is_shared = np.zeros(len(salted_shingles), bool)
    is_shared[first_indices[is_target]] = True
    is_shared = (is_shared & ~is_target)[first_indices]

    is_start = arrays.span_mask(
        bounds[:-1], bounds[1:] - width + 1, len(salted_shingles) - width + 1
    )
    starts = np.flatnonzero(is_start & arrays.window_minima(is_shared, width))
    content_hashes = arrays.window_hashes(salted_shingles, width)
    first_starts = starts[
        arrays.first_occurrence_indices(
            arrays.previous_occurrence_indices(content_hashes[starts])
        )
    ]
    exact_runs = _find_consecutive_runs(
        starts[is_target[starts] & ~is_target[first_starts]]
    )
    exact_starts, ends = arrays.find_covered_intervals(
        exact_runs[0], exact_runs[1] + width - 1
    )
    is_matched = arrays.span_mask(exact_starts, ends, len(salted_shingles))
    positions = np.repeat(shifts, np.diff(bounds)) + np.arange(len(salted_shingles))
    rows, *spans = arrays.flatten_struct_lists(pairs["spans"])
    unresolved = np.flatnonzero(is_target & ~is_matched)
    n_started, n_ended = (
        np.searchsorted(
            (rows.astype(np.int64) << 32) + endpoints, positions[unresolved], "right"
        )
        for endpoints in spans
    )
    unresolved = unresolved[n_started == n_ended]

    lows, highs, can_match = find_aligned_spans(
        prev_indices, bounds, is_target, width, search.min_similarity
    )
    is_new = unresolved.searchsorted(lows) < unresolved.searchsorted(highs)
    is_matched |= arrays.span_mask(lows[is_new], highs[is_new], len(salted_shingles))
    unresolved = unresolved[can_match[unresolved] & ~is_matched[unresolved]]
    is_resolved = is_target.copy()
    is_resolved[unresolved] = False
    for target_slice, source_slice in _iter_pending_comparisons(
        salted_shingles, bounds, pair_indices, is_target, is_shared, is_resolved, search
    ):
        for span in find_similar_spans(
            salted_shingles[target_slice],
            salted_shingles[source_slice],
            is_resolved[target_slice],
            width,
            search.min_similarity,
        ):
            is_matched[target_slice][span] = is_resolved[target_slice][span] = True

    # New words between two verbatim passages only count as an edit if the source has both passages in that order.
    lows = ends[:-1]
    highs = exact_starts[1:]
    shared_indices = np.flatnonzero(is_shared)
    hashes_before = content_hashes[lows - width]
    hashes_after = content_hashes[highs]
    source_hashes = content_hashes[starts[~is_target[starts]]]
    source_hashes = source_hashes[
        arrays.index_of(source_hashes, np.concatenate([hashes_before, hashes_after]))
        >= 0
    ]
    is_unrelated_gap = len(source_hashes) - 1 - arrays.index_of(
        hashes_after, source_hashes[::-1]
    ) <= arrays.index_of(hashes_before, source_hashes)
    is_unrelated_gap &= shared_indices.searchsorted(
        lows
    ) == shared_indices.searchsorted(highs)
    is_matched[
        arrays.concat_ranges(lows[is_unrelated_gap], (highs - lows)[is_unrelated_gap])
    ] = False

    starts, ends = _find_consecutive_runs(positions[is_matched])
    starts, ends = arrays.find_covered_intervals(
        starts, ends + search.shingle_words - 1
    )
    ids = {name: pairs[name].take(starts >> 32) for name in ("doc_id", "source_id")}
    return pa.record_batch(
        {**ids, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )


def _iter_pending_comparisons(
    salted_shingles: np.ndarray,
    bounds: np.ndarray,
    pair_indices: np.ndarray,
    is_target: np.ndarray,
    is_shared: np.ndarray,
    is_resolved: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[tuple[slice, slice]]:
    """Yield the (target, source) slices that share enough shingles to contain a still unresolved duplicate."""
    is_pending = np.isin(
        pair_indices[bounds[:-1]], pair_indices[is_target & ~is_resolved]
    )
    if not is_pending.any():
        return
    lengths = np.diff(bounds)[is_pending]
    pending = arrays.concat_ranges(bounds[:-1][is_pending], lengths)
    bounds = arrays.lengths_to_bounds(lengths)
    prev_indices = arrays.previous_occurrence_indices(salted_shingles[pending])

    starts = arrays.concat_ranges(bounds[:-1], lengths - search.width + 1)
    n_distinct = arrays.sliding_distinct_sums(
        np.ones(len(pending)), prev_indices, search.width
    )[starts]
    min_distinct = np.minimum.reduceat(
        n_distinct, arrays.run_bounds(pair_indices[pending[starts]])[:-1]
    )
    columns = (
        is_shared[pending],
        prev_indices,
        is_resolved[pending],
        np.repeat(min_distinct, np.diff(arrays.run_bounds(pair_indices[pending]))),
    )
    starts, ends = find_unresolved_spans(
        *columns, bounds, search.width, search.min_similarity
    )
    for _, group in groupby(
        map(slice, pending[starts], pending[ends - 1] + 1),
        lambda run: pair_indices[run.start],
    ):
        runs = list(group)
        yield from product(
            [run for run in runs if is_target[run.start]],
            [run for run in runs if not is_target[run.start]],
        )


def _find_exact_duplicates(spans: DataFrame, stage: Stage) -> DataFrame:
    """Return the spans whose ``content`` hash occurs in an earlier document, using the earliest as the source."""
    doc_id_ranges = spans.groupBy("content").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    sources = stage(doc_id_ranges.filter("source_id < last_id").drop("last_id"))
    duplicates = spans.join(sources.hint("shuffle_hash"), "content").filter(
        "source_id < doc_id"
    )
    return duplicates.select("doc_id", "source_id", "start", "end")


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return (
        spans.groupBy(*keys)
        .agg(covered_spans(collect_spans()).alias("spans"))
        .select(*keys, F.inline("spans"))
    )


def _generate_salts(count: int) -> np.ndarray:
    return arrays.mix64(np.arange(1, count + 1, dtype=np.uint64))


def _find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of consecutive positions."""
    bounds = arrays.run_bounds(positions - np.arange(len(positions)))
    return positions[bounds[:-1]], positions[bounds[1:] - 1] + 1
