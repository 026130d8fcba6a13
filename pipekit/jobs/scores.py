"""Streaming jobs for game scores. All drop scores with no event time; per-player jobs also drop null players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.scores import (
    SCORE_SCHEMA,
    Mean,
    pane_rule,
    pane_subtotals,
    scored_at,
)
from pipekit.functions.numbers import round_down
from pipekit.functions.time import HOUR, MICROS_PER_SECOND, MINUTE, from_epoch_seconds
from pipekit.operators.joins import restrict_to
from pipekit.operators.ranking import latest_per_key, top_n
from pipekit.sources.storage import cached
from pipekit.sources.upserts import UpsertTable
from pipekit.streaming.clock import is_valid_event_time
from pipekit.streaming.combiners import combine_windows, read_combined_windows
from pipekit.streaming.panes import start_panes
from pipekit.streaming.run import Batch, StreamRun
from pipekit.streaming.settings import LOCAL_SESSION_MERGE_CONF
from pipekit.streaming.sinks import to_folder, to_upsert_table
from pipekit.streaming.windows import aggregate_by_session

# Games upload scores up to two hours after the event time.
UPLOAD_DELAY = 2.0 * HOUR

_TOTALS_SCHEMA = "first_second bigint, player string, total_score bigint"
_BOARDS_SCHEMA = "first_second bigint, leaders array<struct<place: int, player: string, total_score: bigint>>, version bigint"


def total_player_sessions(
    run: StreamRun,
    subscription: str,
    output: str,
    gap_seconds: float = HOUR,
    allowed_delay: float | None = UPLOAD_DELAY,
    dead_letters: str | None = None,
) -> None:
    """Sum each player's scores per session window, writing each session once it has closed.

    :param dead_letters: folder for scores with an implausible event time (e.g. milliseconds instead of seconds),
        which would otherwise advance the watermark and close all sessions. Defaults to a folder inside the
        checkpoint. These scores are counted in the ``unbelievable-counter`` metric.
    """
    scores = run.read_topic(subscription, SCORE_SCHEMA).filter(F.isnotnull("player"))
    aggregations = {"n_rows": F.count("*"), "total_score": F.sum("score")}
    has_valid_time = is_valid_event_time(
        F.col("epoch_seconds").cast("decimal(19, 0)") * MICROS_PER_SECOND, allowed_delay
    )
    event_time = F.when(has_valid_time, scored_at())
    sessions = aggregate_by_session(
        run, scores, event_time, gap_seconds, ["player"], aggregations, allowed_delay
    )
    run.store("sessions", sessions, output, settings=LOCAL_SESSION_MERGE_CONF)
    invalid_scores = scores.filter(~has_valid_time).observe(
        "set aside", F.count("*").alias("unbelievable-counter")
    )
    run.store(
        "unbelievable", invalid_scores, dead_letters or f"{run.checkpoint}/unbelievable"
    )


def subtotal_score_panes(
    run: StreamRun,
    subscription: str,
    output: str,
    pane_size: int = 5,
    gap_seconds: float = HOUR,
    allowed_delay: float = UPLOAD_DELAY,
) -> None:
    """Write a subtotal for every ``pane_size`` scores in a session, and one for the remainder when it expires."""
    scores = run.read_topic(subscription, SCORE_SCHEMA).withColumn(
        "scored_at", scored_at()
    )
    output_sink = to_folder(run.spark, output)

    def write_subtotals(batch: Batch) -> None:
        output_sink(batch.with_rows(pane_subtotals(batch.rows)))

    start_panes(
        run,
        "panes",
        scores,
        pane_rule(pane_size, gap_seconds),
        allowed_delay,
        write_subtotals,
    )


def keep_leaderboard(
    run: StreamRun,
    subscription: str,
    folder: str,
    window_seconds: int = MINUTE,
    n_places: int = 3,
) -> None:
    """Maintain the top ``n_places`` players per window. Late scores are never dropped.

    A negative score can drop a leader below any other player, so totals are stored for all players
    and each micro-batch re-ranks the windows it affects. The totals are clustered by time,
    so only those windows are read.
    """

    def sum_scores(df: DataFrame) -> DataFrame:
        return df.groupBy("first_second", "player").agg(
            F.sum("total_score").alias("total_score")
        )

    totals_table = UpsertTable(
        run.spark,
        f"{folder}/totals",
        _TOTALS_SCHEMA,
        sum_scores,
        ["first_second", "player"],
    )
    totals_sink = to_upsert_table(totals_table)
    leaderboard_sink = to_upsert_table(_leaderboard_table(run.spark, folder))

    def update_leaderboard(batch: Batch) -> None:
        with cached(batch.rows) as scores:
            totals_sink(batch)
            affected_totals = totals_table.read(
                lambda df: restrict_to(df, scores, "first_second")
            )
            ranked_df = top_n(
                affected_totals,
                ["first_second"],
                [F.desc("total_score"), "player"],
                n_places,
            )
            leaders = F.collect_list(F.struct("place", "player", "total_score")).alias(
                "leaders"
            )
            version = F.lit(batch.number).cast("bigint").alias("version")
            leaderboard_sink(
                batch.with_rows(ranked_df.groupBy("first_second").agg(leaders, version))
            )

    scores = run.read_topic(subscription, SCORE_SCHEMA).select(
        round_down("epoch_seconds", window_seconds).alias("first_second"),
        "player",
        F.col("score").alias("total_score"),
    )
    run.start("leaderboard", scores.dropna(), update_leaderboard)


def read_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Read the leaderboard maintained by ``keep_leaderboard``, with one row per window and rank."""
    leaderboards = _leaderboard_table(spark, folder).read()
    return leaderboards.select(
        from_epoch_seconds("first_second").alias("window_start"), F.inline("leaders")
    )


def keep_window_means(
    run: StreamRun, subscription: str, folder: str, window_seconds: float = MINUTE
) -> None:
    """Maintain the mean score per window across all players. Late scores are never dropped."""
    scores = run.read_topic(subscription, SCORE_SCHEMA)
    combine_windows(
        run, "means", scores, scored_at(), window_seconds, [], "score", Mean(), folder
    )


def read_window_means(spark: SparkSession, folder: str) -> DataFrame:
    """Read the means maintained by ``keep_window_means``: one row per window, null if all its scores are null."""
    return read_combined_windows(spark, folder, Mean(), "mean_score double")


def _leaderboard_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{folder}/boards",
        _BOARDS_SCHEMA,
        lambda df: latest_per_key(df, ["first_second"], ["version"]),
    )
