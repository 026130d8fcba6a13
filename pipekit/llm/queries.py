"""Named queries that run the corpus operators with production parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.llm import (
    classifier,
    decontamination,
    lines,
    packing,
    passages,
    repeats,
    rules,
    sharding,
    simhash,
    training_order,
)
from pipekit.llm.corpus import text_or_empty
from pipekit.llm.spans import total_length
from pipekit.llm.tokens import Encoder, tokenizer_file
from pipekit.plans.tables import table_path
from pipekit.sources.storage import new_work_folder_path, repartition_single_file

N_SHARDS = 40
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
ROW_OVERHEAD_BYTES = 16
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
ORDER_KEY = "epoch-0"
SHUFFLE_KEY = 5
MIN_QUALITY_SCORE = 0.3

_MIN_DOCUMENTS_PER_TASK = 1000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    path = table_path(data_dir, "documents")
    return repartition_single_file(
        spark.read.parquet(path), path, _MIN_DOCUMENTS_PER_TASK
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not appear in the training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` labels (1 for good, 0 for bad), which cover a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards, and report its assignment after adding one more shard.

    The shards span five regions of two racks each. Assignment depends only on the document id and shard count.
    """
    document_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree, expanded_tree = (
        sharding.build_uniform_tree(n, SHARDS_PER_RACK, RACKS_PER_REGION)
        for n in (N_SHARDS, N_SHARDS + 1)
    )
    return sharding.with_shard(
        sharding.assign_shards(document_stats, tree), expanded_tree, name="grown_shard"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary shards in training order, then read them back as one row per sequence."""
    output_dir = new_work_folder_path(spark, "training_order")
    training_order.write_training_order(
        read_documents(spark, data_dir), _build_encoder(), output_dir, ORDER_KEY
    )
    return (
        training_order.read_training_order(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the position of each document chunk."""
    return packing.pack_pieces(
        tokenize_chunks_with_checksums(read_documents(spark, data_dir)).drop("ids")
    )


def tokenize_chunks_with_checksums(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks no longer than one sequence, each with its token ``ids`` and their checksum."""
    chunks = packing.encode_and_split(documents, _build_encoder())
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are near duplicates of text in an earlier document."""
    deduplicated = passages.remove_duplicate_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        (F.size("removed") > 0).alias("has_duplicate"),
        total_length(F.col("removed")).alias("n_removed_words"),
        F.size("removed").cast("bigint").alias("n_spans"),
        "source_ids",
        "text",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the earliest document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and return per-document counts and a hash of the remaining bytes."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or within an edit distance of one."""
    return lines.remove_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


# Lines within an edit distance of one share either their first or their last nine characters.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, text, line, row_number() OVER (ORDER BY doc_id, line_no) AS place
    FROM documents, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY AS t(line, line_no)),
firsts AS (SELECT line, min(place) AS place FROM lines WHERE regexp_matches(line, '[^ \t-\r]') GROUP BY line),
ends AS (SELECT line, place, unnest([left(line, 9), right(line, 9)]) AS tip FROM firsts WHERE length(line) >= 20),
pairs AS (
    SELECT a.place, a.line AS one, b.line AS other, greatest(length(a.line), length(b.line)) AS n
    FROM ends a JOIN ends b USING (tip) WHERE b.place < a.place AND abs(length(a.line) - length(b.line)) <= 1),
repeats AS (
    SELECT lines.place FROM lines JOIN firsts USING (line) WHERE lines.place > firsts.place
    UNION
    SELECT place FROM pairs, unnest(range(n)) AS t(cut)
    WHERE left(one, cut) = left(other, cut) AND right(one, n - cut - 1) = right(other, n - cut - 1))
SELECT doc_id,
       if(count(repeats.place) = 0, any_value(text),
          coalesce(string_agg(line, chr(10) ORDER BY lines.place) FILTER (repeats.place IS NULL), '')) AS text,
       count(*) AS n_lines, count(repeats.place) AS n_removed
FROM lines LEFT JOIN repeats ON lines.place = repeats.place GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level neural classifier, trained with a fifth of the labels held out."""
    documents = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % SHUFFLE_KEY == 0
    model = classifier.fit_classifier(
        documents, read_labels(spark, data_dir).filter(~is_held_out)
    )
    return classifier.with_scores(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80 percent of the five-word shingles of any benchmark item."""
    flagged = decontamination.flag_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "n_items", "containment")


BENCHMARK_CONTAMINATION_SQL = r"""
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words, least(len(words), 5) AS width
    FROM benchmark WHERE len(words) > 0),
item_shingles AS (
    SELECT item_id, row_number() OVER () AS item,
           list_distinct([array_to_string(words[n:n + width - 1], ' ')
                          FOR n IN range(1, len(words) - width + 2)]) AS own
    FROM items),
held AS (
    SELECT DISTINCT doc_id, array_to_string(following[1:width], ' ') AS shingle
    FROM (SELECT doc_id, list(word) OVER (PARTITION BY doc_id ORDER BY n ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
          FROM documents, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) WITH ORDINALITY AS t(word, n)
         ) AS windows(doc_id, following),
         (SELECT DISTINCT width FROM items)),
shares AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM held JOIN (SELECT item_id, item, len(own) AS size, unnest(own) AS shingle FROM item_shingles) USING (shingle)
    GROUP BY doc_id, item_id, item, size HAVING 5 * count(*) >= 4 * size),
found AS (SELECT doc_id, max(containment) AS best FROM shares GROUP BY doc_id, item_id)
SELECT doc_id, count(best) > 0 AS contaminated, count(best) AS n_items, coalesce(max(best), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    results = rules.evaluate_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *signal_cols, "base_failed", "kept")


def _build_encoder() -> Encoder:
    return Encoder(tokenizer_file(VOCABULARY_FILE), END_ID)
