import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pipekit.operators import windows
from pipekit.operators.ordered import SLICE
from pipekit.operators.panes import PaneSpec, as_entries, session_panes, slice_entries
from pipekit.sources.storage import materialize
from tests.support import (
    assert_rows,
    at,
    compute_expected_panes,
    generate_skewed_events,
    compute_expected_sessions,
)

SCHEMA = "k string, t timestamp_ntz, id bigint"
GAP_SECONDS = 10
EVENTS = generate_skewed_events(seed=3)


def test_fixed_windows_include_start_and_exclude_end(frame):
    events = [
        ("a", at(0), 1),
        ("a", at(59.999999), 2),
        ("a", at(60), None),
        (None, at(1), 8),
        ("a", None, 4),
    ]
    df = frame(SCHEMA, events)
    expected = [
        (at(0), at(60), "a", 3),
        (at(60), at(120), "a", None),
        (at(0), at(60), None, 8),
    ]
    assert_rows(
        windows.aggregate_windows(df, "t", 60, ["k"], {"total": F.sum("id")}), expected
    )
    assert windows.assign_windows(df, "t", 60).filter("id = 4").first()[-2:] == (
        None,
        None,
    )


def test_event_at_exact_gap_starts_new_session(frame):
    df = frame(
        SCHEMA,
        [
            ("split", at(0), 1),
            ("split", at(10), 2),
            ("one", at(0), 3),
            ("one", at(9.999999), 4),
        ],
    )
    expected = [
        ("split", at(0), at(10), 1),
        ("split", at(10), at(20), 2),
        ("one", at(0), at(19.999999), 7),
    ]
    assert_rows(
        windows.aggregate_sessions(df, "t", GAP_SECONDS, ["k"], {"total": F.col("id")}),
        expected,
    )


def test_sessions_and_gaps_match_brute_force(frame):
    df = frame(SCHEMA, EVENTS).dropna(subset="k")
    sessions = compute_expected_sessions(EVENTS, GAP_SECONDS)
    expected_totals = [
        (s[0][0], s[0][1], s[-1][1] + (at(GAP_SECONDS) - at(0)), len(s))
        for s in sessions
    ]
    expected_gaps = [
        (a[0][0], a[-1][1], b[0][1])
        for a, b in zip(sessions, sessions[1:])
        if a[0][0] == b[0][0]
    ]
    assert_rows(
        windows.aggregate_sessions(df, "t", GAP_SECONDS, ["k"], {"n": F.lit(1)}),
        expected_totals,
    )
    assert_rows(windows.find_gaps(df, "t", GAP_SECONDS, ["k"]), expected_gaps)


@pytest.mark.parametrize(
    ("size", "rows_per_slice"), [(1, 7), (2, 1), (5, 7), (5, 10**6)]
)
def test_panes_match_brute_force(frame, size, rows_per_slice):
    panes_df = session_panes(
        frame(SCHEMA, EVENTS),
        PaneSpec("k", "t", "id", ["id"], size, GAP_SECONDS, rows_per_slice),
    )
    assert_rows(
        panes_df.withColumn("rows", F.col("rows.id")),
        compute_expected_panes(EVENTS, size, GAP_SECONDS),
    )


def test_duplicate_rows_are_split_across_slices_without_changing_panes(spark):
    event_time = F.expr("TIMESTAMP_NTZ '2025-06-13 18:00:00'")
    df = spark.range(0, 30_001, 1, 1).select(
        F.lit("stuck").alias("k"), event_time.alias("t"), F.lit(7).alias("id")
    )
    spec = PaneSpec("k", "t", "id", ["id"], 3, GAP_SECONDS, rows_per_slice=500)
    entries_df, slicing = slice_entries(as_entries(df, spec), spec, materialize)
    assert (
        slicing.label(entries_df).groupBy(SLICE).count().agg(F.max("count")).first()[0]
        < 5_000
    )

    panes_df = session_panes(df, spec).select("pane_index", F.size("rows"))
    assert_rows(panes_df, [*((index, 3) for index in range(10_000)), (10_000, 1)])


def test_open_intervals_match_brute_force(frame):
    rng = random.Random(4)
    spans = [
        (start, start + rng.choice([-5, 0, 0.5, 1, 3, 2_500]))
        for start in rng.sample(range(6_000), 60)
    ]
    spans += [(0.5, 0.9), (0.5, 1), (0.5, 1.1), (0.5, 1.1)]
    intervals = [(at(start), at(end)) for start, end in spans] + [
        (None, at(5)),
        (at(5), None),
    ]
    expected = Counter(
        at(tick) for tick in range(9_000) for start, end in spans if start <= tick < end
    )
    df = frame("a timestamp_ntz, b timestamp_ntz", intervals)
    assert_rows(windows.count_open_intervals(df, "a", "b", 1), expected.items())


def test_durations_must_be_positive(frame):
    with pytest.raises(ValueError, match="positive"):
        windows.assign_windows(frame(SCHEMA, []), "t", 0)
