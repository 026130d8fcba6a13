"""Exact and near-duplicate line removal using a deletion-neighbourhood join, implemented in Spark SQL.

A *variant* of a line contains ``max_edits`` gap markers, each either inserted or replacing one character.
Two lines are within that edit distance if and only if they share a variant (Bocek et al., *Fast Similarity
Search in Large Dictionaries*, 2007). Because gap positions are preserved, all lines that share a variant are
within that distance of each other, so a line only needs to be compared with the earliest line per variant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.columns import bind
from pipekit.llm.corpus import (
    Stage,
    select_valid_texts,
    staging,
    store,
    deduplicate_by_doc_id,
    text_or_empty,
    join_findings,
)

NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"

# Lines never contain a newline, so it is safe to use as the gap marker.
_GAP_MARKER = "\n"
_LINE_KEY_COLUMNS = ("doc_id", "line_no")


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from each ``text``, and add ``n_lines`` and ``n_removed``.

    The remaining lines keep their order and are joined with newlines. Null text stays null and, like empty
    text, counts as one blank line. Rows are deduplicated by id; rows with a null id are left unchanged.
    """
    documents = deduplicate_by_doc_id(documents)
    duplicates = _find_duplicates(select_valid_texts(documents), max_edits, min_chars)
    removals = duplicates.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("line_nos")
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def rebuild_text(lines: Column) -> Column:
            retained_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removal["line_nos"]
            )
            return F.array_join(
                F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        lines = _split_lines(text_or_empty())
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(
                bind(lines, rebuild_text)
            ),
            "n_lines": F.size(lines).cast("bigint"),
            "n_removed": F.zeroifnull(F.array_size(removal["line_nos"])).cast("bigint"),
        }

    return join_findings(documents, removals, build_output_columns)


def find_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of every line that duplicates an earlier one.

    Lines are ordered by document id, then line number. They are compared against the original input,
    so the earlier line may itself be a duplicate. Blank lines are never treated as duplicates.

    :param max_edits: maximum number of character insertions, deletions or substitutions. One edit scales to
        lines of any length. Above that, a line of ``n`` characters has about ``(2 n) ** max_edits`` variants.
    :param min_chars: shorter lines must match exactly, since a single character can change their meaning.
    """
    return _find_duplicates(
        select_valid_texts(deduplicate_by_doc_id(documents)), max_edits, min_chars
    )


def _find_duplicates(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    if max_edits < 0 or min_chars < 1:
        raise ValueError(
            "max_edits must not be negative, and min_chars must be positive"
        )
    lines = texts.select(
        "doc_id", F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line")
    )
    lines = lines.filter(F.col("line").rlike(NON_BLANK_PATTERN)).withColumn(
        "n_chars", F.length("line")
    )
    digests = [
        F.xxhash64(F.lit(seed), "line").alias(f"digest_{seed}") for seed in range(2)
    ]
    keys = ["digest_0", "digest_1"]

    with staging(texts.sparkSession) as stage:
        index = stage(
            lines.select(
                *_LINE_KEY_COLUMNS, "n_chars", *digests, _half_keys().alias("half_keys")
            )
        )
        duplicates = stage(
            _find_later_occurrences(
                index.select(*keys, *_LINE_KEY_COLUMNS), keys, stage
            ).select(*_LINE_KEY_COLUMNS)
        )
        if max_edits:
            distinct = index.filter(F.col("n_chars") >= min_chars).join(
                duplicates, list(_LINE_KEY_COLUMNS), "anti"
            )
            find_spans = _single_edit_spans if max_edits == 1 else _full_line_spans
            duplicates = duplicates.union(
                _find_near_duplicates(
                    find_spans(distinct, texts, stage), max_edits, stage
                )
            )
        return store(duplicates)


def _find_near_duplicates(spans: DataFrame, max_edits: int, stage: Stage) -> DataFrame:
    """Join lines on variants with gaps between ``low`` and ``high``, then verify each pair's edit distance."""
    variants = spans.withColumn("variant", F.col("line"))
    for n_gaps in range(max_edits):
        variants = variants.withColumn(
            "at", F.explode(F.sequence("low", F.col("high") + n_gaps))
        )
        variants = variants.withColumn("n_deleted", F.explode(F.lit([0, 1])))
        suffix = F.substr("variant", F.col("at") + F.col("n_deleted") + 1)
        variants = variants.withColumn(
            "variant", F.concat(F.left("variant", "at"), F.lit(_GAP_MARKER), suffix)
        )
    variant_keys = stage(
        variants.select(
            F.xxhash64("variant").alias("key"), *_LINE_KEY_COLUMNS, "low", "high"
        )
    )
    pairs = _find_later_occurrences(variant_keys, ["key"], stage).drop("key").distinct()

    lines = stage(spans.select(*_LINE_KEY_COLUMNS, "line").distinct())
    originals = lines.select(
        F.struct(*_LINE_KEY_COLUMNS).alias("earliest"), F.col("line").alias("original")
    )
    pairs_with_text = pairs.join(lines, list(_LINE_KEY_COLUMNS)).join(
        originals, "earliest"
    )
    return (
        pairs_with_text.filter(_is_within_edit_distance(max_edits))
        .select(*_LINE_KEY_COLUMNS)
        .distinct()
    )


def _is_within_edit_distance(max_edits: int) -> Column:
    """Check edit distance on the span only, as Spark's ``levenshtein`` is quadratic. The rest must match exactly."""
    suffix_length = F.greatest(F.length("line") - F.col("high") - 1, F.lit(0))

    def prefix_and_suffix(col_name: str) -> Column:
        return F.struct(
            F.left(col_name, "low").alias("before"),
            F.right(col_name, suffix_length).alias("after"),
        )

    def span_text(col_name: str) -> Column:
        return F.substr(
            col_name,
            F.col("low") + 1,
            F.length(col_name) - F.col("low") - suffix_length,
        )

    has_similar_length = F.abs(F.length("line") - F.length("original")) <= max_edits
    has_similar_span = (
        F.levenshtein(span_text("line"), span_text("original"), max_edits) >= 0
    )
    return (
        has_similar_length
        & (prefix_and_suffix("line") == prefix_and_suffix("original"))
        & has_similar_span
    )


def _single_edit_spans(
    distinct: DataFrame, texts: DataFrame, stage: Stage
) -> DataFrame:
    """Return the line spans where a single gap could produce a shared variant, with no false negatives.

    Two lines that are one edit apart become equal when any span covering the edit is deleted. The first
    pass deletes halves, which prunes most lines using four keys each. The second deletes blocks within the
    halves that matched, and keeps only the blocks where the matching lines first differ.
    Spans are measured on the shorter line of a pair, which has ``base`` characters, so each line is keyed
    once as the shorter line and once as the longer.
    """
    halves = distinct.select(
        *_LINE_KEY_COLUMNS, F.posexplode("half_keys").alias("half", "key")
    )
    candidates = _join_line_text(
        _filter_by_key_aggregate(halves, F.count("*") > 1, stage).select(
            *_LINE_KEY_COLUMNS, "half"
        ),
        texts,
    )
    candidates = candidates.withColumn("n_chars", F.length("line")).withColumn(
        "half", F.array(*_half_spans())[F.col("half")]
    )
    candidates = candidates.select(*_LINE_KEY_COLUMNS, "line", "half.*").withColumn(
        "step", F.expr("int(sqrt(high - low)) + 1")
    )
    candidates = stage(candidates.hint("rebalance", *_LINE_KEY_COLUMNS))

    blocks = candidates.withColumn(
        "low", F.explode(F.sequence("low", F.expr("greatest(low, high - 1)"), "step"))
    )
    blocks = blocks.withColumn("high", F.expr("least(high, low + step)"))
    key = _span_deletion_key(F.struct("base", "low", "high"))
    content = F.expr("substr(line, low + 1, high - low + 1)")
    block_keys = stage(
        blocks.select(
            *_LINE_KEY_COLUMNS,
            "low",
            "high",
            key.alias("key"),
            F.xxhash64(content).alias("content"),
        )
    )
    differing_blocks = _filter_by_key_aggregate(
        block_keys, F.min("content") != F.max("content"), stage
    ).select(*_LINE_KEY_COLUMNS, "low", "high")
    return stage(
        differing_blocks.join(
            candidates.select(*_LINE_KEY_COLUMNS, "line").distinct(),
            list(_LINE_KEY_COLUMNS),
        )
    )


def _full_line_spans(distinct: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
    lines = _join_line_text(distinct.select(*_LINE_KEY_COLUMNS), texts)
    return stage(lines.withColumns({"low": F.lit(0), "high": F.length("line")}))


def _half_spans() -> list[Column]:
    """Return the spans of both halves of a line, treating it first as the shorter and then the longer of a pair."""
    return [
        F.struct(base.alias("base"), low.alias("low"), high.alias("high"))
        for base in (F.col("n_chars"), F.col("n_chars") - 1)
        for low, high in (
            (F.lit(0), F.shiftright(base, 1)),
            (F.shiftright(base, 1), base),
        )
    ]


def _half_keys() -> Column:
    return F.array(*map(_span_deletion_key, _half_spans()))


def _span_deletion_key(stretch: Column) -> Column:
    """Hash the line with the given span deleted."""
    prefix = F.left("line", stretch["low"])
    suffix = F.right("line", stretch["base"] - stretch["high"])
    return F.xxhash64(stretch["base"], stretch["low"], prefix, suffix)


def _find_later_occurrences(
    df: DataFrame, keys: Sequence[str], stage: Stage
) -> DataFrame:
    """Return rows that share their keys with an earlier line. ``earliest`` identifies the first occurrence."""
    return df.join(_find_duplicate_keys(df, keys, stage), list(keys)).filter(
        F.col("earliest") < F.struct(*_LINE_KEY_COLUMNS)
    )


def _filter_by_key_aggregate(
    df: DataFrame, condition: Column, stage: Stage
) -> DataFrame:
    """Keep the rows whose ``key`` group satisfies the aggregate ``condition``."""
    matching_keys = stage(
        df.groupBy("key").agg(condition.alias("is_met")).filter("is_met").select("key")
    )
    return df.join(matching_keys, "key", "semi")


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str], stage: Stage) -> DataFrame:
    """Return duplicate keys with their earliest line, staged so Spark can split skewed join keys across tasks."""
    groups = df.groupBy(*keys).agg(
        F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("earliest"),
        F.count("*").alias("n_rows"),
    )
    return stage(groups.filter("n_rows > 1").drop("n_rows"))


def _join_line_text(line_refs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``line`` text for each ``doc_id`` and ``line_no``, splitting each document only once."""
    struct_columns = line_refs.drop("doc_id").columns
    refs_by_doc = line_refs.groupBy("doc_id").agg(
        F.collect_list(F.struct(*struct_columns)).alias("wanted")
    )

    def add_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda row: row.withField("line", lines[row["line_no"]])
        )

    joined = texts.join(refs_by_doc.hint("shuffle_hash"), "doc_id")
    return joined.select(
        "doc_id", F.inline(bind(_split_lines(F.col("text")), add_line_text))
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
