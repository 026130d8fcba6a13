"""Benchmark contamination detection using MinHash containment search, implemented in Spark SQL.

*Containment* is the fraction of a benchmark item's distinct word shingles that occur in a document. Unlike
Jaccard similarity, it does not decrease as the document grows. The sketch match threshold depends on the
item's size, so items are partitioned by size and each partition is tuned for its upper bound
(based on Zhu et al., *LSH Ensemble*, 2016).

An item's sketch consists of its smallest shingle hashes (bottom-k MinHash). A document's sketch keeps every
hash up to the largest sketch hash of any size partition it is long enough to match, so it grows with the
document. Each item's sketch is longer than the number of shingles that a match may be missing, so the search
has no false negatives. Candidates are then verified against the actual shingles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pipekit.functions.columns import bind, prevent_inlining
from pipekit.llm.corpus import (
    Stage,
    select_valid_texts,
    staging,
    store,
    deduplicate_by_doc_id,
    text_or_empty,
    join_findings,
)
from pipekit.operators.joins import lookup_join

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sketches are sized so that a contained item matches this many hashes, which filters out a single common phrase.
_GUARANTEED_MATCHES = 2


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return every ``doc_id`` and ``item_id`` pair whose exact ``containment`` is at least ``min_containment``.

    ``items`` must have ``item_id`` and ``text`` columns. Text is tokenized into lowercase runs of letters
    and digits, so matching ignores punctuation and spacing. An item shorter than a shingle is matched as
    a single phrase, and an item with no words never matches. Items with the same id, including null, are
    searched separately and reported once with the highest containment. Documents are deduplicated by id,
    and those with a null id are skipped.
    """
    return _find_contaminated_pairs(
        select_valid_texts(deduplicate_by_doc_id(documents)),
        items,
        min_containment,
        shingle_words,
    )


def flag_contamination(
    documents: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of items matched by ``find_contamination`` (``n_items``),
    and their highest ``containment`` (zero if there are no matches) to each document.

    Rows are deduplicated by id. Rows with null or empty text, or a null id, are never flagged.
    """
    documents = deduplicate_by_doc_id(documents)
    matches = _find_contaminated_pairs(
        select_valid_texts(documents), items, min_containment, shingle_words
    )
    doc_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("containment").alias("best")
    )
    return join_findings(
        documents,
        doc_stats,
        lambda stats: {
            "contaminated": stats.isNotNull(),
            "n_items": F.zeroifnull(stats["n_items"]),
            "containment": F.zeroifnull(stats["best"]),
        },
    )


def _find_contaminated_pairs(
    texts: DataFrame, items: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    if not 0 < min_containment <= 1 or shingle_words < 1:
        raise ValueError(
            "min_containment must be above 0 and at most 1, and shingle_words positive"
        )
    with staging(texts.sparkSession) as stage:
        item_sketches = stage(_sketch_items(items, min_containment, shingle_words))
        # Safe to collect: one row per shingle width and power of two, regardless of the item count.
        partitions = item_sketches.groupBy("width", "upper_size").agg(
            F.min("n_needed").alias("n_needed"),
            F.max(F.array_max("sketch")).alias("ceiling"),
        )
        partitions = partitions.collect()
        candidates = stage(_find_candidate_pairs(texts, item_sketches, partitions))
        return store(
            _verify_candidates(
                candidates,
                texts,
                item_sketches,
                {row.width for row in partitions},
                stage,
            )
        )


def _sketch_items(
    items: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """Compute each item's shingles, size partition and sketch, plus the shingle and sketch match thresholds."""

    def required_matches(size: Column) -> Column:
        return F.ceil(size * F.lit(min_containment).cast("decimal(10, 9)")).cast("int")

    tokenized = (
        items.select("item_id", _words(text_or_empty()).alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    shingled = tokenized.select(
        "item_id",
        F.monotonically_increasing_id().alias("item"),
        width.alias("width"),
        F.array_distinct(_shingles(F.col("words"), width)).alias("shingles"),
    )
    size = F.size("shingles")
    upper_size = F.col("upper_size")
    with_bounds = shingled.withColumns(
        {
            "n_needed": required_matches(size),
            "upper_size": F.pow(2, F.ceil(F.log2(size))).cast("int"),
        }
    )
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    sketch = F.slice(
        F.array_sort(hashes),
        1,
        upper_size - required_matches(upper_size) + _GUARANTEED_MATCHES,
    )
    max_missing = size - F.col("n_needed")
    return with_bounds.withColumn("sketch", sketch).withColumn(
        "min_matches", F.size("sketch") - max_missing
    )


def _find_candidate_pairs(
    texts: DataFrame, item_sketches: DataFrame, partitions: Sequence[Row]
) -> DataFrame:
    """Return the document-item pairs whose sketches have at least ``min_matches`` hash matches."""

    def build_doc_sketch(width: int) -> Column:
        words = F.col("words")
        n_shingles = F.size("words") - width + 1
        max_hashes = [
            F.when(n_shingles >= row.n_needed, row.ceiling)
            for row in partitions
            if row.width == width
        ]
        starts = _shingle_starts(words, F.lit(width))
        hashes = F.transform(
            starts, lambda start: F.xxhash64(*(words[start + i] for i in range(width)))
        )
        return bind(
            F.array_max(F.array(*max_hashes)),
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )

    doc_sketches = [
        F.array().cast("array<bigint>"),
        *map(build_doc_sketch, {row.width for row in partitions}),
    ]
    tokenized = texts.select(
        "doc_id", prevent_inlining(_words(F.col("text"))).alias("words")
    )
    probes = tokenized.select(
        "doc_id", F.explode(F.concat(*doc_sketches)).alias("hash")
    )
    index = item_sketches.select(
        F.explode("sketch").alias("hash"), "item", "min_matches"
    )
    match_counts = (
        lookup_join(probes, index, ["hash"])
        .groupBy("doc_id", "item", "min_matches")
        .count()
    )
    return match_counts.filter("count >= min_matches").select("doc_id", "item")


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    item_sketches: DataFrame,
    widths: set[int],
    stage: Stage,
) -> DataFrame:
    """Compute exact containment from the shingle strings and keep the candidates that meet the threshold."""
    candidate_docs = lookup_join(
        texts, stage(candidates.select("doc_id").distinct()), ["doc_id"]
    )
    tokenized = candidate_docs.select(
        "doc_id", prevent_inlining(_words(F.col("text"))).alias("words")
    )
    shingles = [
        F.array().cast("array<string>"),
        *(_shingles(F.col("words"), F.lit(width)) for width in widths),
    ]
    doc_shingles = tokenized.select(
        "doc_id", F.explode(F.concat(*shingles)).alias("shingle")
    )

    pairs = lookup_join(
        candidates,
        item_sketches.select("item", "item_id", "shingles", "n_needed"),
        ["item"],
    )
    pair_columns = ["doc_id", "item", "item_id", "n_needed", "n_shingles"]
    item_shingles = pairs.withColumn("n_shingles", F.size("shingles")).select(
        *pair_columns, F.explode("shingles").alias("shingle")
    )
    verified = (
        item_shingles.join(doc_shingles, ["doc_id", "shingle"], "semi")
        .groupBy(*pair_columns)
        .count()
        .filter("count >= n_needed")
    )
    return verified.groupBy("doc_id", "item_id").agg(
        F.max(F.col("count") / F.col("n_shingles")).alias("containment")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _shingle_starts(words: Column, width: Column) -> Column:
    """Return the zero-based start index of every shingle of ``width`` words."""
    return F.when(
        F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)
    ).otherwise(F.array())


def _shingles(words: Column, width: Column) -> Column:
    return F.transform(
        _shingle_starts(words, width),
        lambda start: F.array_join(F.slice(words, start + 1, width), " "),
    )
