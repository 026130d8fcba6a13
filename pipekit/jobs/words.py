"""Word counts over text files and message streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.words import count_words, decode_messages
from pipekit.functions.text import label_count, words
from pipekit.functions.time import MINUTE
from pipekit.sources.files import read_lines
from pipekit.sources.shards import DEFAULT_HEADER, write_shards
from pipekit.sources.topics import MESSAGE_SCHEMA, stream_topic
from pipekit.sources.upserts import UpsertTable
from pipekit.streaming.frequent import track_frequent_items
from pipekit.streaming.run import Batch, StreamRun
from pipekit.streaming.sinks import to_upsert_table
from pipekit.streaming.windows import ALLOWED_DELAY_SECONDS, aggregate_by_window

PACKED_LINES_SCHEMA = "file_id bigint, line_text string"


def count_words_in_files(spark: SparkSession, input_pattern: str) -> DataFrame:
    """Count how often each word occurs in the text files that match a pattern."""
    return count_words(read_lines(spark, input_pattern))


def write_word_report(
    spark: SparkSession,
    input_pattern: str,
    output_prefix: str,
    header: str = DEFAULT_HEADER,
    n_shards: int = 0,
) -> list[str]:
    """Write one ``word: count`` line per word to text shards with a header, and return their paths.

    Words with a count of one or a prime count get extra formatting from ``label_count``.
    """
    report_df = count_words_in_files(spark, input_pattern).select(
        label_count("word", "occurrences").alias("line")
    )
    return write_shards(report_df, output_prefix, header=header, n_shards=n_shards)


def update_word_counts(
    run: StreamRun, input_pattern: str, table_folder: str, packed: bool = False
) -> None:
    """Upsert the word counts of text files added since the last run into the word count table.

    :param packed: the input is Parquet that holds many text files as rows of ``file_id`` and
        ``line_text``. All lines of a text file must arrive together, e.g. in one delivered folder.
    """
    upsert = to_upsert_table(word_count_table(run.spark, table_folder))

    def merge_counts(batch: Batch) -> None:
        words_df = batch.rows.select(
            "file_id", F.explode(words("line_text")).alias("word")
        )
        file_counts_df = words_df.groupBy("word", "file_id").agg(
            F.count("*").alias("occurrences")
        )
        upsert(
            batch.with_rows(
                file_counts_df.select("word", "occurrences", F.lit(1).alias("n_files"))
            )
        )

    if packed:
        # No rate limits: they could split a text file across micro-batches and double-count it in n_files.
        lines_df = stream_topic(
            run.spark, input_pattern, PACKED_LINES_SCHEMA, limits={}
        )
    else:
        lines_df = run.read_lines(input_pattern).select(
            F.unhex(F.md5("source_file")).alias("file_id"), "line_text"
        )
    run.start("counts", lines_df, merge_counts)


def word_count_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table maintained by ``update_word_counts``: ``word``, ``occurrences`` and ``n_files``."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("occurrences", "n_files"))
        )

    return UpsertTable(
        spark, folder, "word string, occurrences bigint, n_files bigint", sum_counts
    )


def count_words_per_window(
    run: StreamRun,
    subscription: str,
    output: str,
    dead_letters: str,
    window_seconds: float = MINUTE,
    allowed_delay: float | None = ALLOWED_DELAY_SECONDS,
) -> None:
    """Count the words of a message stream per window. Undecodable payloads are written to ``dead_letters``."""
    decoded_df = decode_messages(run.read_raw_topic(subscription, MESSAGE_SCHEMA))
    words_df = decoded_df.select(
        "publish_time", F.explode(words("message_text")).alias("word")
    )
    aggs = {"occurrences": F.count("*")}
    counts_df = aggregate_by_window(
        run, words_df, "publish_time", window_seconds, ["word"], aggs, allowed_delay
    )
    run.store("counts", counts_df, output)
    undecodable_df = decoded_df.filter("NOT is_valid").drop("message_text", "is_valid")
    run.store("undecodable", undecodable_df, dead_letters)


def track_frequent_words(
    run: StreamRun, subscription: str, output: str, error: float = 0.001
) -> None:
    """Maintain bounded-size summaries of a message stream's most frequent words.

    Read them with ``pipekit.streaming.frequent.read_frequent_items``.
    """
    decoded_df = decode_messages(run.read_raw_topic(subscription, MESSAGE_SCHEMA))
    track_frequent_items(
        run,
        decoded_df.select(words("message_text").alias("words")),
        "words",
        output,
        error,
    )
