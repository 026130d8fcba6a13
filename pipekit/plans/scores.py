"""Queries on game scores: aggregations, windows, routing and user-defined functions."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.scores import (
    FINDING_SCHEMA,
    MISSING,
    OUT_OF_RANGE,
    Mean,
    check_score,
    compare_with_overall_scores,
    pane_rule,
    pane_subtotals,
    scored_at,
)
from pipekit.functions.numbers import is_multiple
from pipekit.functions.time import HOUR, MINUTE, window_start
from pipekit.jobs.exports import load_into_table
from pipekit.jobs.scores import (
    keep_leaderboard,
    read_leaderboard,
    subtotal_score_panes,
    total_player_sessions,
)
from pipekit.operators import routing
from pipekit.operators.combiners import Reducer, combine
from pipekit.operators.grouping import collect_sorted_lists
from pipekit.operators.panes import session_panes
from pipekit.operators.ranking import top_n
from pipekit.operators.user_code import apply_function, generate_outputs
from pipekit.operators.windows import aggregate_windows
from pipekit.plans.tables import Workspace, read_table, table_path

# 2025-06-14 00:00 UTC, the boundary between two daily loads.
_MIDNIGHT = 1_749_859_200

MINUTE_SCORES_SQL = """
SELECT *, make_timestamp(floor(epoch_seconds / 60)::BIGINT * 60000000) AS window_start
FROM game_scores WHERE epoch_seconds IS NOT NULL
"""
SESSION_SCORES_SQL = """
SELECT *, max(CASE WHEN pause IS NULL OR pause >= 3600 THEN scored_at END)
              OVER (PARTITION BY player ORDER BY scored_at, score_id) AS session_start
FROM (SELECT *, make_timestamp(epoch_seconds * 1000000) AS scored_at,
             epoch_seconds - lag(epoch_seconds)
                 OVER (PARTITION BY player ORDER BY epoch_seconds, score_id) AS pause
      FROM game_scores WHERE player IS NOT NULL AND epoch_seconds IS NOT NULL)
"""


def score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and mean of all scores as a single row."""
    return _read_scores(spark, data_dir).agg(
        F.count("*").alias("n_rows"),
        F.zeroifnull(F.sum("score")).alias("total_score"),
        F.avg("score").alias("mean_score"),
    )


SCORE_TOTALS_SQL = """
SELECT count(*) AS n_rows, coalesce(sum(score), 0)::BIGINT AS total_score, avg(score) AS mean_score
FROM game_scores
"""


def player_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and mean of each player's scores."""
    return (
        _read_scores(spark, data_dir)
        .groupBy("player")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("score").alias("total_score"),
            F.avg("score").alias("mean_score"),
        )
    )


PLAYER_SCORE_SUMMARY_SQL = """
SELECT player, count(*) AS n_rows, sum(score)::BIGINT AS total_score, avg(score) AS mean_score
FROM game_scores GROUP BY player
"""


def top_scores_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's two highest scores."""
    scores_df = _read_scores(spark, data_dir).filter(F.isnotnull("score"))
    return top_n(scores_df, ["player"], [F.desc("score")], 2).select(
        "player", "place", "score"
    )


TOP_SCORES_PER_PLAYER_SQL = """
SELECT player, (row_number() OVER (PARTITION BY player ORDER BY score DESC))::INT AS place, score
FROM game_scores WHERE score IS NOT NULL QUALIFY place <= 2
"""


def player_score_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each player's scores into a sorted list."""
    return collect_sorted_lists(
        _read_scores(spark, data_dir), ["player"], "score", "scores"
    )


PLAYER_SCORE_LISTS_SQL = """
SELECT player, list(score ORDER BY score NULLS FIRST) AS scores FROM game_scores GROUP BY player
"""


def scores_against_side_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each score with the global mean and the top 100 scores."""
    return compare_with_overall_scores(
        _read_scores(spark, data_dir).select("score_id", "score")
    )


SCORES_AGAINST_SIDE_VALUES_SQL = """
WITH leaders AS (SELECT score FROM game_scores WHERE score IS NOT NULL ORDER BY score DESC LIMIT 100)
SELECT score_id, score, score / nullif((SELECT avg(score) FROM game_scores), 0) AS times_mean,
       CASE WHEN score IS NOT NULL
            THEN (SELECT count(*) FROM leaders WHERE leaders.score > g.score)::INT END AS leaders_above
FROM game_scores g
"""


def player_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each player's scores over one-minute event-time windows."""
    aggregations = {"total_score": F.sum("score")}
    return aggregate_windows(
        _read_scores(spark, data_dir), scored_at(), MINUTE, ["player"], aggregations
    )


PLAYER_WINDOW_SCORES_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, player,
       sum(score)::BIGINT AS total_score
FROM ({MINUTE_SCORES_SQL}) GROUP BY ALL
"""


def window_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all scores over one-minute event-time windows."""
    aggregations = {"total_score": F.sum("score")}
    return aggregate_windows(
        _read_scores(spark, data_dir), scored_at(), MINUTE, [], aggregations
    )


WINDOW_SCORE_TOTALS_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, sum(score)::BIGINT AS total_score
FROM ({MINUTE_SCORES_SQL}) GROUP BY ALL
"""


def score_session_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a subtotal for every five scores in a session from the archive."""
    timestamped_df = _read_scores(spark, data_dir).withColumn("scored_at", scored_at())
    return pane_subtotals(session_panes(timestamped_df, pane_rule(5, HOUR)))


SCORE_SESSION_PANES_SQL = f"""
SELECT player, session_start, pane_index, count(*)::INT AS n_rows, count(*) = 5 AS complete,
       sum(score)::BIGINT AS total_score
FROM (SELECT *, (row_number() OVER (PARTITION BY player, session_start
                                    ORDER BY scored_at, score_id) - 1) // 5 AS pane_index
      FROM ({SESSION_SCORES_SQL}))
GROUP BY ALL
"""


def stream_score_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a subtotal for every five scores in a session from the stream."""
    workspace = Workspace(spark, "panes")
    with workspace.run_to_end() as run:
        subtotal_score_panes(
            run, table_path(data_dir, "game_scores"), workspace.path("panes")
        )
    return workspace.read("panes")


STREAM_SCORE_PANES_SQL = SCORE_SESSION_PANES_SQL


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each player's streamed scores over session windows with a one-hour inactivity gap."""
    workspace = Workspace(spark, "sessions")
    with workspace.run_to_end() as run:
        total_player_sessions(
            run,
            table_path(data_dir, "game_scores"),
            workspace.path("sessions"),
            allowed_delay=None,
        )
    return workspace.read("sessions")


STREAM_PLAYER_SESSIONS_SQL = f"""
SELECT player, session_start, max(scored_at) + INTERVAL 1 HOUR AS session_end, count(*) AS n_rows,
       sum(score)::BIGINT AS total_score
FROM ({SESSION_SCORES_SQL}) GROUP BY ALL
"""


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three players per minute from the leaderboard maintained by the streaming job."""
    workspace = Workspace(spark, "leaderboard")
    with workspace.run_to_end() as run:
        keep_leaderboard(
            run, table_path(data_dir, "game_scores"), workspace.path("leaderboard")
        )
    return read_leaderboard(spark, workspace.path("leaderboard"))


STREAM_LEADERBOARD_SQL = f"""
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY sum(score) DESC, player))::INT AS place,
       player, sum(score)::BIGINT AS total_score
FROM ({MINUTE_SCORES_SQL}) WHERE player IS NOT NULL AND score IS NOT NULL
GROUP BY window_start, player QUALIFY place <= 3
"""


def partition_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route even scores to output 0 and odd scores to output 1, and return their labelled union."""
    scores_df = _read_scores(spark, data_dir).select("score_id", "score")
    outputs = routing.partition_by_index(
        scores_df, F.pmod("score", F.lit(2)), 2
    ).outputs
    return routing.union_labelled(dict(enumerate(outputs)), "output_index").select(
        *scores_df.columns, "output_index"
    )


PARTITION_BY_INDEX_SQL = """
SELECT score_id, score, abs(score % 2)::INT AS output_index FROM game_scores WHERE score IS NOT NULL
"""


def tagged_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every score to ``main``, and also multiples of two to ``x`` and multiples of three to ``y``."""
    conditions = {"x": is_multiple("score", 2), "y": is_multiple("score", 3)}
    outputs = routing.tagged_outputs(_read_scores(spark, data_dir), conditions)
    return routing.union_labelled(outputs, "tag").select("score_id", "tag", "score")


TAGGED_OUTPUTS_SQL = """
SELECT score_id, 'main' AS tag, score FROM game_scores
UNION ALL SELECT score_id, 'x', score FROM game_scores WHERE score % 2 = 0
UNION ALL SELECT score_id, 'y', score FROM game_scores WHERE score % 3 = 0
"""


def append_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two daily loads of scores to a table created from a compact schema, and return it."""
    table = Workspace(spark, "loads").table("scores")
    scores_path = table_path(data_dir, "game_scores")
    for day_filter in (
        f"epoch_seconds < {_MIDNIGHT}",
        f"epoch_seconds >= {_MIDNIGHT} OR epoch_seconds IS NULL",
    ):
        load_into_table(
            spark,
            scores_path,
            table,
            "score_id:INTEGER,player:STRING,score:FLOAT",
            day_filter,
        )
    return spark.table(table)


APPEND_TO_TABLE_SQL = "SELECT score_id, player, score::DOUBLE AS score FROM game_scores"


def user_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each score by ten with a user-defined Python function."""
    scaled_score = apply_function(lambda score: score * 10, "bigint", "score")
    return _read_scores(spark, data_dir).select(
        "score_id", "score", scaled_score.alias("scaled_score")
    )


USER_ROW_FUNCTION_SQL = (
    "SELECT score_id, score, score * 10 AS scaled_score FROM game_scores"
)


def user_tagged_score_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scores in a single pass with a user-defined check that routes violations to tagged outputs."""
    scores_df = _read_scores(spark, data_dir)
    output_dir = Workspace(spark, "checks").path("findings")
    thresholds = {"max_score": 1_000_000, "min_time": 1}
    outputs = generate_outputs(
        scores_df,
        check_score,
        FINDING_SCHEMA,
        [MISSING, OUT_OF_RANGE],
        output_dir,
        thresholds,
    )
    return routing.union_labelled(outputs, "tag").select(
        "score_id", "tag", "field_name", "field_value"
    )


USER_TAGGED_SCORE_CHECKS_SQL = """
WITH faults AS (
    SELECT score_id, 'missing' AS tag, 'player' AS field_name, NULL::BIGINT AS field_value
    FROM game_scores WHERE player IS NULL
    UNION ALL SELECT score_id, 'missing', 'score', NULL FROM game_scores WHERE score IS NULL
    UNION ALL SELECT score_id, 'missing', 'epoch_seconds', NULL FROM game_scores WHERE epoch_seconds IS NULL
    UNION ALL SELECT score_id, 'out_of_range', 'score', score FROM game_scores WHERE score > 1000000
    UNION ALL SELECT score_id, 'out_of_range', 'epoch_seconds', epoch_seconds FROM game_scores WHERE epoch_seconds < 1)
SELECT * FROM faults
UNION ALL SELECT score_id, 'main', '', score FROM game_scores ANTI JOIN faults USING (score_id)
"""


def user_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the greatest common divisor of scores, per player and globally, with a user-defined reducer."""
    scores_df = _read_scores(spark, data_dir).filter(F.isnotnull("score"))
    gcd_reducer = Reducer(lambda values: math.gcd(*values))
    result_schema = "score_step bigint"
    results_by_scope = {
        "player": combine(scores_df, ["player"], "score", gcd_reducer, result_schema),
        "all": combine(scores_df, [], "score", gcd_reducer, result_schema).withColumn(
            "player", F.lit(None)
        ),
    }
    return routing.union_labelled(results_by_scope, "scope").fillna({"score_step": 0})


USER_REDUCER_SQL = """
SELECT if(grouping(player) = 1, 'all', 'player') AS scope, player,
       coalesce(list_reduce(list(abs(score)), lambda a, b: gcd(a, b)), 0) AS score_step
FROM game_scores WHERE score IS NOT NULL GROUP BY ROLLUP (player)
"""


def user_mean_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score globally, per player and per minute with a single user-defined aggregate."""
    windowed_df = _read_scores(spark, data_dir).withColumn(
        "minute", window_start(scored_at(), MINUTE)
    )
    group_keys = ["scope", "player", "window_start"]
    scopes = F.expr(
        "stack(3, 'all', NULL, NULL, 'player', player, NULL, 'window', NULL, minute)"
    ).alias(*group_keys)
    stacked_df = windowed_df.select(scopes, "score").filter(
        "scope != 'window' OR window_start IS NOT NULL"
    )
    # Add a placeholder so the global mean has a row even when the input is empty.
    placeholder_df = spark.range(0, 1, 1, 1).selectExpr("'all'", "NULL", "NULL", "NULL")
    return combine(
        stacked_df.union(placeholder_df),
        group_keys,
        "score",
        Mean(),
        "mean_score double",
    )


USER_MEAN_COMBINER_SQL = f"""
SELECT 'all' AS scope, NULL AS player, NULL AS window_start, avg(score) AS mean_score FROM game_scores
UNION ALL SELECT 'player', player, NULL, avg(score) FROM game_scores GROUP BY player
UNION ALL SELECT 'window', NULL, window_start, avg(score) FROM ({MINUTE_SCORES_SQL}) GROUP BY window_start
"""


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_scores")
