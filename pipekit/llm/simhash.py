"""Near-duplicate document detection using SimHash fingerprints.

To find fingerprints within Hamming distance ``k``, each is split into ``k // 2 + 1`` segments, at least one
of which must differ in at most one bit. That segment matches exactly once the bit is masked out, so the 64
single-wildcard variants serve as equi-join keys (Zhang et al., *HmSearch*, 2013). These keys are nearly
twice as long as those of ``k + 1`` exact-match blocks, and produce far fewer false-positive candidates.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.llm.arrays import (
    map_slices,
    row_indices,
    run_bounds,
    shingle_hashes,
    rebatch_by_key,
)
from pipekit.llm.corpus import (
    Stage,
    staging,
    store,
    deduplicate_by_doc_id,
    text_or_empty,
    join_findings,
)
from pipekit.operators.graphs import connected_components
from pipekit.sources.storage import generate_unique_name

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET = 4096

_BITS = 64
_BUCKET_KEYS = ("variant", "mask")
_EDGE_SCHEMA = "a bigint, b bigint"
_ENTRIES_PER_STEP = 200_000
_EDGES_PER_TASK = 1_000_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text.

    A bit is set if it is set in more than half of the shingle hashes, counting repeated shingles.
    A text with no words has a fingerprint of zero.
    """
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, bounds = shingle_hashes(texts, shingle_words)
        bin_offsets = row_indices(bounds) * 256
        byte_cols = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(bin_offsets + col, minlength=256 * len(texts)).reshape(-1, 256)
            for col in byte_cols
        )
        is_set = (
            2 * np.hstack([histogram @ byte_to_bits for histogram in histograms])
            > np.diff(bounds)[:, None]
        )
        return pa.array(
            np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
        )

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return map_slices(texts, compute_fingerprints)

    return simhash(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. The
    ``component_id`` is the smallest id in the connected component, which may be the document's own.

    Null, empty and blank texts have a fingerprint of zero and are matched like any other. Rows are
    deduplicated by id. A row with a null id gets a fingerprint, but no edges and a null component.
    """
    return _group_documents(
        deduplicate_by_doc_id(documents), shingle_words, max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and all rows with a null id."""
    documents = deduplicate_by_doc_id(documents)
    keep_col = generate_unique_name("kept")
    duplicates = (
        _group_documents(documents, shingle_words, max_distance)
        .filter("component_id != doc_id")
        .select("doc_id")
    )
    return (
        join_findings(documents, duplicates, lambda match: {keep_col: match.isNull()})
        .filter(keep_col)
        .drop(keep_col)
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Add ``component_id`` to rows that have a unique ``doc_id`` and a ``fingerprint``.

    :param max_bucket: maximum bucket size for pairwise comparison. Larger buckets are split further,
        which loses no edges and does not change the result.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_bucket at least 2 ** max_distance"
        )
    with staging(fingerprints.sparkSession) as stage:
        fingerprints = stage(fingerprints)
        rows_with_id = fingerprints.filter(F.isnotnull("doc_id"))
        nodes = stage(
            rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        components = connected_components(
            _build_edges(nodes, max_distance, max_bucket, stage)
        )
        labels = nodes.join(components, "node", "left").select(
            "fingerprint", F.coalesce("component", "node")
        )
        labelled = fingerprints.join(
            stage(labels.toDF("fingerprint", "label")), "fingerprint", "left"
        )
        component = F.when(F.isnotnull("doc_id"), F.col("label"))
        return store(
            labelled.select("doc_id", "fingerprint", component.alias("component_id"))
        )


def variant_masks(max_distance: int) -> list[int]:
    """Return the bitmask for every single-wildcard variant of every segment."""
    segments = np.array_split(np.arange(_BITS), max_distance // 2 + 1)
    return [
        _bitmask(segment[segment != wildcard])
        for segment in segments
        for wildcard in segment
    ]


def _group_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    return group_fingerprints(
        documents.select(F.col("doc_id").cast("bigint"), fingerprint_col), max_distance
    )


def _build_edges(
    nodes: DataFrame, max_distance: int, max_bucket: int, stage: Stage
) -> DataFrame:
    """Build edges that give the same connected components as all pairs within ``max_distance``."""
    entries = nodes.withColumn(
        "mask", F.explode(F.lit(variant_masks(max_distance)).cast("array<bigint>"))
    )
    edge_dfs = []
    while True:
        entries = entries.withColumn(
            "variant", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        hot_keys = stage(
            entries.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > max_bucket)
        )
        buckets = (
            entries.join(hot_keys, list(_BUCKET_KEYS), "anti")
            .repartition(*_BUCKET_KEYS)
            .sortWithinPartitions(*_BUCKET_KEYS)
        )
        edge_dfs.append(
            stage(
                buckets.mapInArrow(
                    partial(_join_buckets, max_distance=max_distance), _EDGE_SCHEMA
                )
            )
        )
        if hot_keys.isEmpty():
            break
        oversized = entries.join(hot_keys, list(_BUCKET_KEYS), "semi").select(
            "fingerprint", "node", "mask"
        )
        split = oversized.mapInArrow(
            partial(_split_buckets, max_distance=max_distance),
            oversized.schema.toNullable(),
        )
        entries = stage(split.distinct())

    # An edge appears in many buckets. Merging edges in bounded chunks saves most connected-components iterations.
    edges = reduce(DataFrame.union, edge_dfs)
    return edges.coalesce(1 + edges.count() // _EDGES_PER_TASK).mapInArrow(
        _merge_edges, _EDGE_SCHEMA
    )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Split buckets by extending each mask with each of ``max_distance + 1`` blocks of its unused bits.

    Any pair within ``max_distance`` matches on at least one block.
    """
    n_blocks = max_distance + 1

    def extend_mask(mask: int) -> list[int]:
        unused_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
        return [
            mask | _bitmask(block) for block in np.array_split(unused_bits, n_blocks)
        ]

    for batch in batches:
        masks, mask_indices = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        extended_masks = np.array(
            [extend_mask(mask) for mask in masks.tolist()], np.int64
        )[mask_indices].ravel()
        replicated = batch.drop_columns("mask").take(
            np.repeat(np.arange(len(batch)), n_blocks)
        )
        yield replicated.append_column("mask", pa.array(extended_masks))


def _join_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted entries on the bucket keys, emitting star edges per component instead of all pairs."""
    for batch in rebatch_by_key(batches, _BUCKET_KEYS, _ENTRIES_PER_STEP):
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        bucket_bounds = run_bounds(*(batch[name].to_numpy() for name in _BUCKET_KEYS))
        pair_batches = _find_close_pairs(
            batch["fingerprint"].to_numpy().view(np.uint64), bucket_bounds, max_distance
        )
        yield _build_star_edges(nodes, (node_indices[pairs] for pairs in pair_batches))


def _find_close_pairs(
    fingerprints: np.ndarray, bucket_bounds: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of index pairs that share a bucket and are within ``max_distance``."""
    bucket_ends = np.repeat(bucket_bounds[1:], np.diff(bucket_bounds))
    indices = np.arange(len(fingerprints))
    buffer = []
    n_buffered = 0
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + offset])
            <= max_distance
        ]
        buffer.append(np.stack([matches, matches + offset]))
        n_buffered += len(matches)
        if n_buffered >= _ENTRIES_PER_STEP or not len(indices):
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
        if not len(indices):
            return


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_into_stars(edges: list[np.ndarray]) -> pa.RecordBatch:
        nodes, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        return _build_star_edges(nodes, [node_indices.reshape(2, -1)])

    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) >= _EDGES_PER_TASK:
            yield merge_into_stars(buffer)
            buffer = []
    if buffer:
        yield merge_into_stars(buffer)


def _build_star_edges(
    nodes: np.ndarray, pair_batches: Iterable[np.ndarray]
) -> pa.RecordBatch:
    """Connect each node to the smallest node in its component, using union-find.

    ``pair_batches`` holds pairs of indices into ``nodes``, which must be sorted.
    """
    roots = np.arange(len(nodes))
    for pairs in pair_batches:
        while (needs_union := roots[pairs[0]] != roots[pairs[1]]).any():
            pairs = roots[pairs[:, needs_union]]
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})


def _bitmask(bits: np.ndarray) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return int(np.bitwise_or.reduce(np.int64(1) << bits.astype(np.int64)))
