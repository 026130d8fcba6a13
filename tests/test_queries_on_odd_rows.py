"""Test queries with no SQL equivalent on small edge-case tables, against brute-force results or held-out data.

All rides, readings and people, including the malformed messages, are synthetic test data.
"""

import hmac
import math
import random
import statistics
from collections import Counter
from itertools import count

import numpy as np
import pytest

from pipekit.plans import maps, payments, records, rides, sensors, words
from pipekit.session import session_settings
from tests.support import assert_rows, at, write_tables

INVALID_POSITIONS = [
    (0.0, 0.0),
    (999.0, 5.0),
    (None, 5.0),
    (math.nan, 5.0),
    (5.0, -math.inf),
]
INVALID_SENSOR_LINES = [
    None,
    "",
    "t,plant,press,bar",
    "t,plant,press,bar,ERR",
    "t;plant;press;bar;1",
    't,"a,b",press,bar,1',
]

_ids = count()


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that writes the given input tables, runs a named query and collects the result."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path_factory.mktemp("data"), tables)
    ).collect()


def make_message(offset_seconds, payload):
    return next(_ids), at(offset_seconds), payload, at(offset_seconds)


def make_point(ride_id, offset_seconds, status, position=(5.0, 5.0), fare=None):
    envelope = {
        "message_id": next(_ids),
        "event_timestamp": at(offset_seconds),
        "arrival_time": at(offset_seconds),
    }
    fields = {"ride_id": ride_id, "ride_status": status, "meter_reading": fare}
    return envelope | fields | {"latitude": position[0], "longitude": position[1]}


def make_trip(ride_id, origin, destination, seconds=60, fare=9.0):
    return [
        make_point(ride_id, 0, "pickup", origin),
        make_point(ride_id, seconds, "dropoff", destination, fare),
    ]


def make_invalid_trips():
    valid_position = (7.0, 7.0)
    return [
        *make_trip(None, valid_position, valid_position),
        *make_trip("no time passes", valid_position, valid_position, seconds=0),
        *make_trip("picked up twice", valid_position, valid_position),
        make_point("picked up twice", 1, "pickup", valid_position),
        make_point("shouted status", 0, "pickup", valid_position),
        make_point("shouted status", 9, "DROPOFF", valid_position, 9.0),
        *(
            point
            for n, position in enumerate(INVALID_POSITIONS)
            for point in make_trip(f"no fix {n}", valid_position, position)
        ),
    ]


def test_frequent_words_skip_undecodable_messages(run):
    texts = [f"the rare{n} {'Да' if n % 40 == 0 else ''}\nit's" for n in range(3_000)]
    undecodable = [None, b"", *[b"loud \xff"] * 500]
    messages = [
        make_message(0, payload) for payload in [*map(str.encode, texts), *undecodable]
    ]
    estimates = dict(
        run(words.approx_frequent_words, text_messages=messages + messages[:1])
    )

    exact_counts = Counter(word for text in texts + texts[:1] for word in text.split())
    expected = {word: exact_counts[word] for word in ("the", "it's", "Да")}
    assert estimates == pytest.approx(expected, abs=0.001 * exact_counts.total())


def test_ride_spanning_hours_is_counted_once_in_grand_total(run):
    first_hour_points = [
        make_point(ride_id, 3_599.999, None)
        for ride_id in ("a", "A", "a ", "", None, "long")
    ]
    later_points = [
        make_point("long", 3_600, "dropoff"),
        make_point(None, 7_200, "pickup"),
    ]
    estimates = run(
        rides.approx_distinct_rides, ride_points=first_hour_points * 3 + later_points
    )
    assert_rows(estimates, [(at(0), 5), (at(3_600), 1), (None, 5)])


def test_percentiles_ignore_non_finite_values(run):
    lines = [
        f"t,plant,press,bar,{value}"
        for value in [*range(-9, 91), "NaN", "Infinity", "-Infinity", "1e999"]
    ]
    messages = [
        make_message(0, line)
        for line in [
            *lines,
            *INVALID_SENSOR_LINES,
            "t,idle,press,bar,NaN",
            "t,,,, 7 ,extra",
        ]
    ]
    percentiles = run(
        sensors.approx_pressure_percentiles, sensor_messages=messages + messages[-1:]
    )
    assert_rows(percentiles, [("plant", 100, -5.0, 40.0, 85.0), ("", 2, 7.0, 7.0, 7.0)])


def test_only_negative_values_trigger_alerts(run):
    non_alerting_lines = [
        f"t,plant,press,bar,{value}" for value in ("0", "-0.0", "NaN", "9")
    ] + INVALID_SENSOR_LINES
    subnormal = make_message(0, "t,100%s,press,bar, -5e-324 ")
    negative_inf = make_message(0, "t,,press,bar,-Infinity")
    messages = [
        *(make_message(0, line) for line in non_alerting_lines),
        subnormal,
        negative_inf,
        negative_inf,
    ]
    expected = [
        (
            subnormal[0],
            "100%s",
            -5e-324,
            "Received negative pressure value (-4.9E-324) from factory 100%s",
        ),
        *[
            (
                negative_inf[0],
                "",
                -math.inf,
                "Received negative pressure value (-Infinity) from factory ",
            )
        ]
        * 2,
    ]
    assert_rows(
        run(sensors.negative_pressure_alerts, sensor_messages=messages), expected
    )


def test_smaller_load_test_is_prefix_of_larger_one(run):
    messages = [make_message(0, line) for line in INVALID_SENSOR_LINES]
    smaller, larger = (
        sorted(run(sensors.publish_test_readings, sensor_messages=messages * n))
        for n in (1, 9)
    )
    assert [reading.seq for reading in larger] == list(range(9 * len(messages)))
    assert larger[: len(messages)] == smaller
    assert not any(None in reading for reading in larger)


def test_train_test_split_depends_only_on_payment_id(run):
    ids = [-(2**63), 2**63 - 1, *range(998)]
    split = run(
        payments.train_test_split,
        payments=[(payment_id, None, math.nan, None) for payment_id in ids],
    )
    assert_rows(
        run(
            payments.train_test_split,
            payments=[(payment_id, "", 0.0, -1) for payment_id in ids[::-1]],
        ),
        split,
    )
    assert sorted(row.payment_id for row in split) == sorted(ids)
    assert Counter(row.subset for row in split) == pytest.approx(
        {"train": 900, "test": 100}, abs=48
    )


def test_distinct_non_null_names_get_distinct_tokens(spark, run):
    people = [
        ("Ann", "Cook"),
        ("Ann", "Cook"),
        ("ann", None),
        ("Ann ", ""),
        ("", "Cook"),
        ("Änn\0", "Cook"),
    ]
    with session_settings(spark, {records.SECRET_SETTING: "made-up secret"}):
        tokenized = run(
            records.tokenize_parquet_files, person_jobs=[*people, (None, "Cook")]
        )
    expected = [
        (hmac.new(b"made-up secret", name.encode(), "sha256").hexdigest(), job)
        for name, job in people
    ]
    assert_rows(tokenized, expected)


def test_cell_flow_rank_uses_only_valid_trips(run):
    # Cell 0 has a self-loop, cell 2 has no incoming trips and cell 3 has no outgoing trips (a dangling node).
    positions = [(-1.0, -180.0), (0.0, 1.0), (90.0, 180.0), (-0.001, -0.001)]
    routes = [(0, 0), (0, 1), (0, 1), (1, 0), (1, 3), (2, 1)]
    points = [
        point
        for n, (a, b) in enumerate(routes)
        for point in make_trip(f"ride {n}", positions[a], positions[b])
    ]
    ranked = run(
        maps.cell_flow_rank, ride_points=points + points[:3] + make_invalid_trips()
    )

    transition_matrix, weights = np.zeros((4, 4)), np.full(4, 1 / 4)
    for origin, destination in routes:
        transition_matrix[destination, origin] += 0.85 / sum(
            route[0] == origin for route in routes
        )
    for _ in range(20):
        weights = (
            transition_matrix @ weights + (1 - (transition_matrix @ weights).sum()) / 4
        )
    cells = [
        [math.floor(degrees * 128) for degrees in position] for position in positions
    ]
    assert_rows(
        ranked, [(*cell, weight) for cell, weight in zip(cells, weights.tolist())]
    )


def test_pickup_zones_recover_twelve_separated_clusters(run):
    rng = random.Random(1)
    clusters = [
        [
            make_point(
                None, 0, "pickup", (rng.gauss(n // 4, 0.01), rng.gauss(n % 4, 0.01))
            )
            for _ in range(5 + 9 * n)
        ]
        for n in range(12)
    ]
    invalid_points = [
        make_point("a", 0, "Pickup"),
        *(make_point("a", 0, "pickup", position) for position in INVALID_POSITIONS),
    ]
    assignments = run(
        maps.pickup_zones, ride_points=sum(clusters, invalid_points) + clusters[0]
    )

    expected = [
        (
            pickup["message_id"],
            *(
                statistics.mean(p[axis] for p in cluster)
                for axis in ("latitude", "longitude")
            ),
        )
        for cluster in clusters
        for pickup in cluster
    ]
    assert_rows(
        [(row.message_id, row.centre_lat, row.centre_lon) for row in assignments],
        expected,
    )
    assert {row.zone_id for row in assignments} == set(range(12))


def test_fare_model_recovers_tariff_despite_invalid_and_outlier_fares(run):
    rng = random.Random(2)
    points = []
    origin = (40.0, -70.0)
    for number in range(600):
        seconds = rng.uniform(60, 1_800)
        degrees_north = rng.uniform(-0.1, 0.1)
        fare = 3 + seconds / 120 + 200 * abs(degrees_north)
        points += make_trip(
            f"ride {number}",
            origin,
            (origin[0] + degrees_north, origin[1]),
            seconds,
            fare,
        )
    for fare in (None, 0.0, -4.0, math.nan, math.inf, 1e12):
        points += make_trip(f"meter shows {fare}", origin, origin, fare=fare)
    scored = run(
        rides.fare_model, ride_points=points + points[:9] + make_invalid_trips()
    )

    assert len(scored) == 601 and all(
        math.isfinite(row.predicted_fare) for row in scored
    )
    held_out = [row for row in scored if row.subset == "test" and row.fare < 1e12]
    assert len(held_out) > 30
    assert [row.predicted_fare for row in held_out] == pytest.approx(
        [row.fare for row in held_out], abs=0.01
    )


def test_forecast_learns_that_low_pressure_persists(run):
    # One reading every ten minutes; the training data ends at step 54.
    readings = {
        (machine, step): make_message(
            600 * step,
            f"t,plant,{machine},bar,{3 if (step + 7 * machine) % 60 < 12 else 60}",
        )
        for machine in range(20)
        for step in range(72)
    }
    new_machine_messages = [
        make_message(40_000, "t,plant,new,bar,3"),
        make_message(40_000, "t,plant,new,bar,60"),
    ]
    invalid_messages = [
        make_message(40_000, line)
        for line in [
            *INVALID_SENSOR_LINES,
            "t,plant,0,bar,NaN",
            "t,plant,0,bar,-Infinity",
        ]
    ]
    forecast = run(
        sensors.low_pressure_forecast,
        sensor_messages=[*readings.values()] * 2
        + new_machine_messages
        + invalid_messages,
    )

    expected = [
        (reading[0], reading[2].endswith(",3"))
        for (_, step), reading in readings.items()
        if step >= 54
    ]
    assert_rows([row[:2] for row in forecast], expected)
    bad_risks, good_risks = (
        [row.risk for row in forecast if row.is_bad == is_bad]
        for is_bad in (True, False)
    )
    assert (np.sign(np.subtract.outer(bad_risks, good_risks)).mean() + 1) / 2 >= 0.9
