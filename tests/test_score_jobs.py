from datetime import datetime

import pytest

from pipekit.analytics.scores import SCORE_SCHEMA
from pipekit.jobs import scores
from pipekit.streaming.run import Until
from tests.support import START_EPOCH_SECONDS, assert_rows, at


def score(player, points, second):
    return second, player, points, START_EPOCH_SECONDS + second


def test_late_score_merges_two_open_sessions(feed, run_job, path, stored):
    topic = feed(SCORE_SCHEMA)
    topic.publish(
        score("a", 1, 0),
        score("a", 2, 7_000),
        score("b", None, 0),
        score("b", 4, 3_600),
        score(None, 9, 0),
    )
    run_job(scores.total_player_sessions, topic.address, path("out"))
    topic.publish(score("a", None, 3_500))
    run_job(
        scores.total_player_sessions, topic.address, path("out"), until=Until.DRAINED
    )
    expected = [
        ("a", at(0), at(10_600), 3, 3),
        ("b", at(0), at(3_600), 1, None),
        ("b", at(3_600), at(7_200), 1, 4),
    ]
    assert_rows(stored("out"), expected)


def test_buffered_scores_survive_restart(feed, run_job, path, stored):
    topic = feed(SCORE_SCHEMA)
    topic.publish(score("a", 1, 0), score("a", None, 1), score("a", 4, 2))
    run_job(scores.subtotal_score_panes, topic.address, path("out"), pane_size=2)
    topic.publish(score("a", 8, 3), score("a", None, 4))
    run_job(
        scores.subtotal_score_panes,
        topic.address,
        path("out"),
        pane_size=2,
        until=Until.DRAINED,
    )
    assert_rows(
        stored("out").drop("player", "session_start"),
        [(0, 2, True, 1), (1, 2, True, 12), (2, 1, False, None)],
    )


def test_negative_score_promotes_unranked_player_to_leaderboard(
    spark, feed, run_job, path
):
    topic = feed(SCORE_SCHEMA)
    topic.publish(
        score("a", 9, 0),
        score("c", 5, 1),
        score("b", 5, 2),
        score("z", 1, 60),
        score("n", None, 0),
    )
    run_job(scores.keep_leaderboard, topic.address, path("board"), n_places=2)
    topic.publish(score("a", -7, 59), (99, "unset clock", 3, -1))
    run_job(scores.keep_leaderboard, topic.address, path("board"), n_places=2)
    expected = [
        (datetime(1969, 12, 31, 23, 59), 1, "unset clock", 3),
        (at(0), 1, "b", 5),
        (at(0), 2, "c", 5),
        (at(60), 1, "z", 1),
    ]
    assert_rows(scores.read_leaderboard(spark, path("board")), expected)


@pytest.mark.parametrize(
    ("allowed_delay", "n_set_aside"), [(None, 1), (scores.UPLOAD_DELAY, 2)]
)
def test_wrong_timestamp_unit_causes_no_data_loss(
    feed, run_job, path, stored, allowed_delay, n_set_aside
):
    topic = feed(SCORE_SCHEMA)
    options = {"allowed_delay": allowed_delay, "dead_letters": path("dead")}
    topic.publish(
        score("a", 1, 0),
        (90, "milliseconds", 2, 1_749_859_200_000),
        (91, "nanoseconds", 4, 1_749 * 10**15),
    )
    topic.publish(score("b", 8, 5))
    run_job(
        scores.total_player_sessions,
        topic.address,
        path("out"),
        limits={"maxFilesPerTrigger": 1},
        **options,
    )
    topic.publish(score("a", 16, 10), score("c", 32, 20))
    run = run_job(
        scores.total_player_sessions,
        topic.address,
        path("out"),
        until=Until.DRAINED,
        **options,
    )

    all_scores_df = (
        stored("out")
        .select("player", "total_score")
        .union(stored("dead").select("player", "score"))
    )
    assert_rows(
        all_scores_df,
        [("a", 17), ("milliseconds", 2), ("nanoseconds", 4), ("b", 8), ("c", 32)],
    )
    assert stored("dead").count() == run.counters["unbelievable-counter"] == n_set_aside


def test_incremental_update_scans_only_totals_near_affected_window(
    spark, feed, run_job, path, monkeypatch
):
    topic = feed(SCORE_SCHEMA)
    scan_metrics = []
    original_restrict_to = scores.restrict_to
    topic.publish(
        *(score(f"player {n % 500}", 1, 60 * (n // 500)) for n in range(200_000))
    )
    run_job(scores.keep_leaderboard, topic.address, path("board"))

    def restrict_to_spy(*args):
        filtered_df = original_restrict_to(*args)
        filtered_df.collect()
        scan_metrics.append(
            filtered_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
        )
        return filtered_df

    monkeypatch.setattr(scores, "restrict_to", restrict_to_spy)
    topic.publish(score("player 3", 9, 6_000))
    run_job(scores.keep_leaderboard, topic.address, path("board"))
    assert 500 < scan_metrics[0].apply("numOutputRows").value() <= 25_000
    leader_df = scores.read_leaderboard(spark, path("board")).filter("total_score > 1")
    assert_rows(leader_df, [(at(6_000), 1, "player 3", 10)])
