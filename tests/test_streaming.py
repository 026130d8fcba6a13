import random
import re
from collections import Counter
from datetime import datetime
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pipekit.operators.joins import lookup_join
from pipekit.operators.panes import PaneSpec
from pipekit.session import session_settings
from pipekit.sources.storage import list_names
from pipekit.streaming.counters import LATE_ROWS_COUNTER
from pipekit.streaming.frequent import read_frequent_items, track_frequent_items
from pipekit.streaming.panes import start_panes
from pipekit.streaming.run import StreamRun, Until
from pipekit.streaming.settings import CLUSTER_STATE_CONF
from pipekit.streaming.sinks import fan_out, to_folder
from pipekit.streaming.windows import deduplicate_messages, aggregate_by_window
from tests.support import (
    assert_rows,
    at,
    compute_expected_panes,
    generate_skewed_events,
)

SCHEMA = "k string, t timestamp_ntz, id bigint"
GAP_SECONDS = 10
ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": 1}


@pytest.fixture
def topic(feed):
    return feed(SCHEMA)


@pytest.fixture
def count_job(topic, path):
    def job(run, allowed_delay):
        events_df = run.read_topic(topic.address, SCHEMA)
        counts_df = aggregate_by_window(
            run, events_df, "t", 7, [], {"n": F.count("*")}, allowed_delay
        )
        run.start(
            "counts", counts_df.drop("window_end"), to_folder(run.spark, path("out"))
        )

    return job


@pytest.fixture
def pane_job(topic, path):
    def job(run, size, allowed_delay, crash=False):
        sink = to_folder(run.spark, path("out"))

        def write_batch(batch):
            sink(batch.with_rows(batch.rows.withColumn("rows", F.col("rows.id"))))
            if crash:
                raise RuntimeError("power cut")

        spec = PaneSpec("k", "t", "id", ["id"], size, GAP_SECONDS, rows_per_slice=1)
        start_panes(
            run,
            "panes",
            run.read_topic(topic.address, SCHEMA),
            spec,
            allowed_delay,
            write_batch,
        )

    return job


def test_window_is_written_once_and_late_rows_are_counted(
    topic, count_job, run_job, stored
):
    start = 7 - (at(0) - datetime(1970, 1, 1)).total_seconds() % 7
    topic.publish(("a", at(start), 1), ("a", at(start + 11.999), 2))
    run_job(count_job, 5)
    assert stored("out").collect() == []

    topic.publish(("a", at(start + 1), 3), ("a", at(start + 12), 4))
    run_job(count_job, 5)
    assert stored("out").collect() == [(at(start), 2)]

    topic.publish(
        *[("a", at(start + 2), 5)] * 50,
        ("a", at(start - 100), 7),
        ("a", at(start + 8), 6),
    )
    assert run_job(count_job, 5, until=Until.DRAINED).counters[LATE_ROWS_COUNTER] == 51
    assert_rows(stored("out"), [(at(start), 2), (at(start + 7), 3)])


def test_drain_waits_for_last_batch_and_keeps_pre_epoch_timestamps(
    topic, count_job, run_job, stored
):
    for ts in (
        datetime(9999, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
        datetime(1969, 12, 31, 23, 59, 53),
    ):
        topic.publish(("a", ts, 0))
    run_job(count_job, None, until=Until.DRAINED, limits=ONE_FILE_PER_TRIGGER)
    assert [tuple(row) for row in stored("out").orderBy("window_start").collect()][
        0
    ] == (ts, 2)
    assert stored("out").count() == 2

    run_job(count_job, None, until=Until.DRAINED)
    assert stored("out").count() == 2
    with pytest.raises(ValueError, match="was drained"):
        run_job(count_job, None)


def test_future_timestamp_fails_job_before_any_window_closes(
    topic, count_job, run_job, path, spark
):
    topic.publish(("a", at(0), 1), ("a", datetime(9999, 1, 1), 2))
    with pytest.raises(
        StreamingQueryException, match="9999-01-01 00:00:00 is not believable"
    ):
        run_job(count_job, 5)
    assert spark.read.schema("n bigint").parquet(path("out")).isEmpty()


def test_counters_survive_crash_and_count_replayed_batch_once(
    spark, topic, run_job, path
):
    def job(run, crash):
        counter_sink = run.counter_sink("rows", {"n": F.count("*")})

        def write_batch(batch):
            counter_sink(batch)
            if crash:
                raise RuntimeError("power cut")

        run.start("count", run.read_topic(topic.address, SCHEMA), write_batch)

    topic.publish(("a", at(0), 1), ("a", at(0), 2))
    # Simulate a killed run: commit the batch without ever reading Spark's query progress.
    job(StreamRun(spark, path("checkpoint"), Until.CAUGHT_UP), crash=False)
    for query in spark.streams.active:
        query.awaitTermination()
    topic.publish(("a", at(0), 3))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(job, crash=True)
    assert run_job(job, crash=False).counters == {"n": 3}


def test_run_retains_only_latest_commit_marker(spark, topic, run_job, path, stored):
    for i in range(4):
        topic.publish(("a", at(0), i))
    sink = to_folder(spark, path("out"))
    run_job(
        lambda run: run.start("copy", run.read_topic(topic.address, SCHEMA), sink),
        limits=ONE_FILE_PER_TRIGGER,
    )
    assert (stored("out").count(), len(list_names(spark, path("out/_changes")))) == (
        4,
        1,
    )


def test_interrupted_drain_closes_no_windows(
    spark, topic, count_job, run_job, path, stored
):
    for i in range(4):
        topic.publish(("a", at(0), i))
    with StreamRun(
        spark, path("checkpoint"), Until.DRAINED, ONE_FILE_PER_TRIGGER
    ) as run:
        count_job(run, None)
        run.stop()
    run_job(count_job, None, until=Until.DRAINED, limits=ONE_FILE_PER_TRIGGER)
    assert stored("out").select("n").collect() == [(4,)]


def test_job_can_run_after_drain_fails_to_start(topic, count_job, run_job):
    with pytest.raises(ValueError, match="positive"):
        run_job(
            lambda run: PaneSpec("k", "t", "id", [], 1, gap_seconds=0),
            until=Until.DRAINED,
        )
    run_job(count_job, None)


def test_batch_replay_after_post_write_failure_is_idempotent(
    topic, run_job, path, stored
):
    def job(run, crash):
        sink = to_folder(run.spark, path("out"))

        def write_batch(batch):
            sink(batch)
            if crash:
                raise RuntimeError("power cut")

        run.start(
            "copy", run.read_topic(topic.address, SCHEMA).select("id"), write_batch
        )

    topic.publish(("a", at(0), 1))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(job, crash=True)
    topic.publish(("a", at(0), 2))
    run_job(job, crash=False)
    assert_rows(stored("out"), [(1,), (2,)])


def test_fan_out_sink_failure_does_not_duplicate_rows_in_other_sink(
    topic, run_job, path, stored
):
    def job(run, second_id_expr):
        outputs = [(lambda df: df.select("id"), to_folder(run.spark, path("first")))]
        outputs.append(
            (
                lambda df: df.select(second_id_expr.alias("id")),
                to_folder(run.spark, path("second")),
            )
        )
        run.start("copy", run.read_topic(topic.address, SCHEMA), fan_out(*outputs))

    topic.publish(("a", at(0), 1))
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_job(job, F.raise_error("disk full").cast("bigint"))
    run_job(job, F.col("id"))
    assert stored("first").collect() == stored("second").collect() == [(1,)]


def test_new_job_rejects_output_folder_with_existing_data(
    spark, topic, run_job, path, stored
):
    spark.range(1).write.parquet(path("out"))
    with pytest.raises(FileExistsError, match="did not write"):
        run_job(
            lambda run: run.store(
                "copy", run.read_topic(topic.address, SCHEMA), path("out")
            )
        )
    assert stored("out").collect() == [(0,)]


def test_windows_resume_from_cluster_state_store(
    spark, topic, count_job, run_job, tmp_path, stored
):
    with session_settings(
        spark, CLUSTER_STATE_CONF | {"spark.sql.shuffle.partitions": "2"}
    ):
        for until in (Until.CAUGHT_UP, Until.DRAINED):
            topic.publish(("a", at(0), 1))
            run_job(count_job, 5, until=until)
    assert stored("out").select("n").collect() == [(2,)]
    assert list(tmp_path.glob("checkpoint/**/*.changelog"))


@pytest.mark.parametrize(("salts", "n_meeting"), [(1, 25_000), (8, 5)])
def test_deduplication_runs_in_jvm_and_salting_reduces_skew(
    topic, run_job, path, stored, salts, n_meeting
):
    state_metrics = []

    def job(run):
        deduplicated_df = deduplicate_messages(
            run.read_topic(topic.address, SCHEMA), "id", "t", None, salts
        )
        assert not re.search(
            "Python|Arrow|Pandas",
            deduplicated_df._jdf.queryExecution().analyzed().toString(),
        )
        run.store("unique", deduplicated_df, path("out"))
        run.on_progress(
            lambda name, progress: state_metrics.append(
                progress.stateOperators[0].customMetrics
            )
        )

    for other_rows in ([("b", at(0), 2)], [], [], [], []):
        topic.publish(*[("a", at(0), 1)] * 5_000, *other_rows)
    run_job(job)
    assert_rows(stored("out"), [("a", at(0), 1), ("b", at(0), 2)])
    assert state_metrics[0]["numDroppedDuplicateRows"] == n_meeting - 1


def test_stream_joins_table_too_large_to_broadcast(spark, topic, run_job, path, stored):
    def job(run):
        joined_df = lookup_join(
            run.read_topic(topic.address, SCHEMA),
            spark.range(9),
            ["id"],
            max_broadcast_rows=2,
        )
        run.start("join", joined_df.select("k", "id"), to_folder(spark, path("out")))

    topic.publish(
        ("a", at(0), 1), ("a", at(0), 1), ("b", at(0), 99), ("c", at(0), None)
    )
    run_job(job)
    assert_rows(stored("out"), [("a", 1)] * 2)


@pytest.mark.parametrize("size", [2, 5])
def test_in_order_panes_are_independent_of_batch_boundaries_and_restarts(
    topic, pane_job, run_job, stored, size
):
    events = generate_skewed_events(seed=size)
    batches = batched(
        sorted(events, key=lambda event: (event[1] or at(0), event[2])),
        len(events) // 4 + 1,
    )
    topic.publish(*next(batches))
    run_job(pane_job, size, 0)
    topic.publish(*next(batches))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(pane_job, size, 0, crash=True)
    for batch in batches:
        topic.publish(*batch)
    run_job(pane_job, size, 0, until=Until.DRAINED, limits=ONE_FILE_PER_TRIGGER)
    assert_rows(stored("out"), compute_expected_panes(events, size, GAP_SECONDS))


@pytest.fixture
def pane_states(pane_job, run_job):
    """Return a function that runs the pane job and collects state operator metrics for each micro-batch."""

    def collect_state_metrics(size, allowed_delay):
        state_metrics = []

        def job(run):
            pane_job(run, size, allowed_delay)
            run.on_progress(
                lambda name, progress: state_metrics.extend(progress.stateOperators)
            )

        run_job(job)
        return state_metrics

    return collect_state_metrics


def test_full_panes_fire_immediately_and_expired_sessions_are_evicted(
    topic, pane_states, stored
):
    topic.publish(
        ("a", at(0), 1), ("a", at(1), 2), ("a", at(2), 3), (None, at(11.999), 4)
    )
    assert pane_states(2, 0)[-1].numRowsTotal == 1
    assert_rows(stored("out"), [("a", at(0), 0, True, [1, 2])])

    topic.publish((None, at(12), 5))
    assert pane_states(2, 0)[-1].numRowsTotal == 0
    assert_rows(
        stored("out"), [("a", at(0), 0, True, [1, 2]), ("a", at(0), 1, False, [3])]
    )


def test_state_is_updated_only_for_keys_in_batch(topic, pane_states, stored):
    topic.publish(*((f"key {i}", at(0), i) for i in range(5_000)))
    pane_states(2, 100)
    topic.publish(("key 7", at(1), -1))
    state_metrics = pane_states(2, 100)
    assert (
        sum(metrics.numRowsUpdated for metrics in state_metrics),
        state_metrics[-1].numRowsTotal,
    ) == (1, 5_000)
    assert_rows(stored("out"), [("key 7", at(0), 0, True, [7, -1])])


def test_future_dated_row_is_emitted_without_expiring_sessions(
    topic, pane_job, run_job, stored
):
    future_ts = datetime(9999, 1, 1)
    topic.publish(("a", at(0), 1), ("b", future_ts, 2))
    run_job(pane_job, 2, 0)
    topic.publish(("a", at(1), 3))
    run_job(pane_job, 2, 0, until=Until.DRAINED)
    assert_rows(
        stored("out"), [("a", at(0), 0, True, [1, 3]), ("b", future_ts, 0, False, [2])]
    )


def test_small_pane_batch_writes_few_files(spark, topic, pane_job, run_job, stored):
    topic.publish(*((f"key {i}", at(0), i) for i in range(500)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        run_job(pane_job, 1, 0)
    assert stored("out").count() == 500 and len(stored("out").inputFiles()) <= 2


def test_late_row_merges_sessions_that_already_fired(topic, pane_job, run_job, stored):
    topic.publish(
        ("a", at(0), 1),
        ("a", at(1), 2),
        ("a", at(16), 3),
        ("a", at(17), 4),
        ("a", at(18), 5),
    )
    topic.publish(("a", at(8), 6))
    topic.publish(("a", at(-5), 7))
    run_job(pane_job, 2, 100, until=Until.DRAINED, limits=ONE_FILE_PER_TRIGGER)
    expected = [
        ("a", at(0), 0, True, [1, 2]),
        ("a", at(16), 0, True, [3, 4]),
        ("a", at(0), 2, True, [6, 5]),
        ("a", at(-5), 3, False, [7]),
    ]
    assert_rows(stored("out"), expected)


@pytest.mark.parametrize("allowed_delay", [0, 10**6])
def test_each_row_is_in_exactly_one_pane_regardless_of_arrival_order(
    topic, pane_job, run_job, stored, allowed_delay
):
    events = generate_skewed_events(seed=8)
    for batch in batched(
        random.Random(8).sample(events, len(events)), len(events) // 3 + 1
    ):
        topic.publish(*batch)
    run_job(
        pane_job, 3, allowed_delay, until=Until.DRAINED, limits=ONE_FILE_PER_TRIGGER
    )
    panes = stored("out").collect()
    assert sorted(n for pane in panes for n in pane.rows) == sorted(
        event[2] for event in events if None not in event
    )
    assert all(
        pane.complete == (len(pane.rows) == 3) and len(pane.rows) <= 3 for pane in panes
    )


def test_frequent_item_error_bounds_hold_across_restarts(spark, feed, run_job, path):
    schema = "items array<string>"
    relative_error = 0.02
    topic = feed(schema)
    items = [f"rare {n}" for n in range(30_000)] + [
        f"common {n}" for n in range(12) for _ in range(n * 200)
    ]

    def job(run):
        track_frequent_items(
            run,
            run.read_topic(topic.address, schema),
            "items",
            path("out"),
            relative_error,
        )

    for batch in batched(items[::2] + items[1::2][::-1], 15_000):
        topic.publish(
            *((list(chunk),) for chunk in batched(batch, 50)), (None,), ([None],)
        )
        run_job(job)
    estimates = dict(read_frequent_items(spark, path("out"), relative_error).collect())
    exact_counts = Counter(items)
    max_error = relative_error * len(items)
    assert (
        estimates
        and {item for item, count in exact_counts.items() if count >= 2 * max_error}
        <= estimates.keys()
    )
    assert all(
        max_error <= estimate <= exact_counts[item] <= estimate + max_error
        for item, estimate in estimates.items()
    )
