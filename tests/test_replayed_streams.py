"""Test that stateful jobs match the batch result when input arrives in chunks, with a restart after each chunk."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from pipekit.analytics.sensors import READING_FIELDS, parse_lines
from pipekit.jobs import rides, scores, sensors, words
from pipekit.plans.catalog import named_queries
from pipekit.plans.tables import SCHEMAS, table_path
from pipekit.sources.schemas import parse_compact_schema
from pipekit.sources.tables import create_table
from pipekit.streaming.run import Until
from tests.support import assert_matches_sql, assert_rows, data_folder

RUNS = (Until.CAUGHT_UP, Until.CAUGHT_UP, Until.DRAINED)


@pytest.fixture
def replay(feed, run_job):
    """Run a job repeatedly, publishing a new chunk before each run. Row order is random unless ``order`` is given."""

    def run(job, tables, *sinks, order=(), **options):
        chunks_by_topic = {
            feed(SCHEMAS[name], name): split_table_by_run(name, order)
            for name in tables
        }
        for run_index, until in enumerate(RUNS):
            for topic, chunks in chunks_by_topic.items():
                topic.publish(*chunks[run_index])
            run_job(
                job,
                *(topic.address for topic in chunks_by_topic),
                *sinks,
                until=until,
                **options
            )

    return run


def split_table_by_run(table_name, sort_columns):
    table = pq.read_table(table_path(data_folder("sf0.001"), table_name))
    table = table.take(np.random.default_rng(0).permutation(len(table)))
    if sort_columns:
        table = table.sort_by([(column, "ascending") for column in sort_columns])
    return np.array_split(table.to_pylist(), len(RUNS))


def assert_matches_named_query(query_name, df):
    assert_matches_sql(df, named_queries()[query_name].sql, data_folder("sf0.001"))


def test_word_counts(replay, path, stored):
    replay(
        words.count_words_per_window,
        ["text_messages"],
        path("out"),
        path("dead"),
        allowed_delay=None,
    )
    assert_matches_named_query("stream_word_count", stored("out"))


def test_sensor_means_and_errors(spark, replay, path, table, stored):
    create_table(spark, table, parse_compact_schema(sensors.MEANS_SCHEMA))
    replay(
        sensors.monitor_sensors,
        ["sensor_messages"],
        path("errors"),
        table,
        allowed_delay=None,
    )
    assert_matches_named_query(
        "sensor_monitoring", spark.table(table).drop("timestamp")
    )
    assert_matches_named_query(
        "sensor_error_topic", parse_lines(stored("errors")).select(*READING_FIELDS)
    )


def test_fares_at_window_rates(replay, path, stored):
    replay(
        rides.convert_fares_at_window_rate,
        ["ride_points", "rate_ticks"],
        path("out"),
        allowed_delay=None,
    )
    assert_matches_named_query("stream_fares_at_window_rate", stored("out"))


def test_ride_states(spark, replay, path):
    replay(rides.keep_ride_states, ["ride_points"], path("states"))
    assert_matches_named_query(
        "stream_ride_state_upsert", rides.ride_state_table(spark, path("states")).read()
    )


def test_ride_pairs_and_unmatched_events(replay, path, stored):
    sinks = path("pairs"), path("leftovers"), path("dead")
    replay(
        rides.pair_rides,
        ["ride_messages"],
        *sinks,
        order=["publish_time", "message_id"],
        allowed_delay=0
    )
    assert_matches_named_query("stream_ride_pairs", stored("pairs"))
    unmatched_df = stored("leftovers").select(
        "message_id", "publish_time", "ride_id", "ride_status"
    )
    assert_matches_named_query("incomplete_ride_panes", unmatched_df)


def test_score_panes(replay, path, stored):
    sort_columns = ["epoch_seconds", "score_id"]
    replay(
        scores.subtotal_score_panes,
        ["game_scores"],
        path("out"),
        order=sort_columns,
        allowed_delay=0,
    )
    assert_matches_named_query("stream_score_panes", stored("out"))


def test_player_sessions(replay, path, stored):
    replay(
        scores.total_player_sessions, ["game_scores"], path("out"), allowed_delay=None
    )
    assert_matches_named_query("stream_player_sessions", stored("out"))


def test_leaderboard(spark, replay, path):
    replay(scores.keep_leaderboard, ["game_scores"], path("board"))
    assert_matches_named_query(
        "stream_leaderboard", scores.read_leaderboard(spark, path("board"))
    )


def test_window_means(spark, replay, path):
    replay(scores.keep_window_means, ["game_scores"], path("means"))
    batch_df = (
        named_queries()["user_mean_combiner"]
        .run(spark, data_folder("sf0.001"))
        .filter("scope = 'window'")
    )
    assert_rows(
        scores.read_window_means(spark, path("means")),
        batch_df.select("window_start", "mean_score"),
    )


def test_run_rate(spark, replay, path):
    replay(rides.keep_run_rate, ["ride_points"], path("earnings"))
    assert_matches_named_query(
        "stream_meter_run_rate", rides.read_run_rate(spark, path("earnings"))
    )


def test_sensor_history(spark, replay, path, table, stored):
    replay(sensors.store_sensor_history, ["sensor_messages"], table, path("dead"))
    assert_matches_named_query("sensor_history_own_time", spark.table(table))
    n_messages = pq.read_metadata(
        table_path(data_folder("sf0.001"), "sensor_messages")
    ).num_rows
    assert spark.table(table).count() + stored("dead").count() == n_messages
