"""Queries over text files and text messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.words import (
    UpperCase,
    WordIndexer,
    clean_tokens,
    decode_messages,
    top_tokens,
)
from pipekit.jobs.exports import export_lines
from pipekit.jobs.words import count_words_per_window, track_frequent_words
from pipekit.operators.grouping import concat_texts
from pipekit.operators.user_code import generate_rows
from pipekit.plans.tables import Workspace, read_raw_table, read_table, table_path
from pipekit.sources.files import read_lines
from pipekit.streaming.frequent import read_frequent_items

WORD_PATTERN_SQL = r"'[\p{L}\p{N}_'']+'"
# DuckDB converts case per character, so Unicode's special casing rules are applied explicitly.
TOKENS_SQL = r"""
SELECT file_id, line_no, lang, token_no,
       lower(regexp_replace(replace(regexp_replace(token, '[.,;]', '', 'g'), 'İ', 'i̇'),
                            '(\pL[\pM''’:]*)Σ([\pM''’:]*([^\pL\pM''’:]|$))', '\1ς\2', 'g')) AS sanitized
FROM text_lines, unnest(string_split(line_text, ' ')) WITH ORDINALITY AS t(token, token_no)
"""


def clean_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and sanitize each line, then uppercase the tokens in a user-defined step with lifecycle hooks."""
    lines_df = read_raw_table(spark, data_dir, "text_lines")
    return clean_tokens(lines_df, UpperCase(), "upper_word", "file_id", "line_no")


CLEAN_WORDS_SQL = f"""
SELECT file_id, line_no, token_no, sanitized,
       upper(replace(replace(replace(sanitized, 'ß', 'ss'), 'ﬁ', 'fi'), 'ﬂ', 'fl')) AS upper_word
FROM ({TOKENS_SQL})
"""


def user_step_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's position in its line, using a user-defined flat-map step with lifecycle hooks."""
    lines_df = read_raw_table(spark, data_dir, "text_lines").select(
        "file_id", "line_no", "line_text"
    )
    return generate_rows(lines_df, WordIndexer(), WordIndexer.SCHEMA)


USER_STEP_WORD_INDEX_SQL = f"""
SELECT file_id, line_no, start_at, piece AS word
FROM (SELECT file_id, line_no, piece,
             (sum(length(piece)) OVER (PARTITION BY file_id, line_no ORDER BY place) - length(piece) + 1)::BIGINT
                    AS start_at
      FROM text_lines,
           unnest(regexp_extract_all(line_text, {WORD_PATTERN_SQL} || '|(?s:.)')) WITH ORDINALITY AS t(piece, place))
WHERE regexp_full_match(piece, {WORD_PATTERN_SQL})
"""


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent sanitized tokens per language, with their relative frequencies."""
    return top_tokens(read_raw_table(spark, data_dir, "text_lines"), "lang", 20)


TOP_WORDS_PER_LANGUAGE_SQL = f"""
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, sanitized))::INT AS place,
       sanitized AS word, count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM ({TOKENS_SQL}) WHERE sanitized <> '' GROUP BY lang, sanitized QUALIFY place <= 20
"""


def join_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each file's lines into a single string, ordered by line number."""
    files_df = concat_texts(
        read_table(spark, data_dir, "text_lines"),
        ["file_id"],
        "line_text",
        "line_no",
        ". ",
    )
    return files_df.withColumnRenamed("n_texts", "n_lines")


JOIN_LINES_PER_FILE_SQL = """
SELECT file_id, count(*) AS n_lines, string_agg(line_text, '. ' ORDER BY line_no) AS joined_text
FROM text_lines GROUP BY file_id
"""


def write_sharded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all lines to 16 gzip shards with headers, then read them back and count each distinct line."""
    workspace = Workspace(spark, "export")
    lines_path = table_path(data_dir, "text_lines")
    export_lines(
        spark,
        lines_path,
        workspace.path("shards/lines"),
        ".txt.gz",
        n_shards=16,
        header="corpus export",
    )
    return (
        read_lines(spark, workspace.path("shards"))
        .groupBy("line_text")
        .agg(F.count("*").alias("copies"))
    )


WRITE_SHARDED_TEXT_SQL = """
SELECT line_text, count(*) AS copies
FROM (SELECT unnest(string_split(line_text, chr(10))) AS line_text FROM text_lines
      UNION ALL SELECT unnest(['corpus export', '']) FROM range(16))
GROUP BY line_text
"""


def decode_text_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's size in bytes and, if it is valid UTF-8, its decoded text."""
    n_bytes = F.octet_length("payload").cast("bigint").alias("n_bytes")
    decoded_df = decode_messages(read_table(spark, data_dir, "text_messages"))
    return decoded_df.select("message_id", n_bytes, "is_valid", "message_text")


DECODE_TEXT_PAYLOADS_SQL = """
SELECT message_id, octet_length(payload) AS n_bytes, try(decode(payload)) IS NOT NULL AS is_valid,
       try(decode(payload)) AS message_text
FROM text_messages
"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the message stream over one-minute tumbling windows."""
    workspace = Workspace(spark, "words")
    topic = table_path(data_dir, "text_messages")
    with workspace.run_to_end() as run:
        count_words_per_window(
            run,
            topic,
            workspace.path("counts"),
            workspace.path("undecodable"),
            allowed_delay=None,
        )
    return workspace.read("counts")


STREAM_WORD_COUNT_SQL = f"""
SELECT date_trunc('minute', publish_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       word, count(*) AS occurrences
FROM text_messages, unnest(regexp_extract_all(try(decode(payload)), {WORD_PATTERN_SQL})) AS t(word)
GROUP BY ALL
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in the message stream: all with a frequency of at least 0.2%, and none below 0.1%."""
    workspace = Workspace(spark, "frequent")
    error_bound = 0.001
    with workspace.run_to_end() as run:
        track_frequent_words(
            run,
            table_path(data_dir, "text_messages"),
            workspace.path("summaries"),
            error_bound,
        )
    return read_frequent_items(
        spark, workspace.path("summaries"), share=error_bound
    ).toDF("word", "occurrences")
