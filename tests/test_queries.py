"""Test each named query against its reference SQL, or against its invariants if it has no SQL equivalent."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pipekit.analytics.machines import forecast_low_pressure
from pipekit.plans import maps, records, sensors, words
from pipekit.plans.catalog import named_queries
from pipekit.plans.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    data_folder,
    connect_duckdb,
    get_physical_plan,
)

QUERIES = named_queries()


@pytest.fixture(scope="module")
def data_dir():
    return data_folder("sf0.01")


@pytest.fixture
def result(spark, data_dir):
    return lambda name: QUERIES[name].run(spark, data_dir)


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(result, data_dir, name):
    df = result(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(df),
    )
    assert_matches_sql(df, QUERIES[name].sql, data_dir)


def test_approx_frequent_words_within_error_bounds(result, sql):
    exact_counts = dict(
        sql(
            f"SELECT word, sum(occurrences) FROM ({words.STREAM_WORD_COUNT_SQL}) GROUP BY word"
        )
    )
    estimates = dict(result("approx_frequent_words").collect())
    tolerance = 0.001 * sum(exact_counts.values())
    assert {
        word for word, count in exact_counts.items() if count >= 2 * tolerance
    } <= estimates.keys()
    assert all(
        exact_counts[word] >= tolerance and abs(exact_counts[word] - count) <= tolerance
        for word, count in estimates.items()
    )


def test_approx_distinct_rides_within_tolerance(result, sql):
    statement = """
        SELECT date_trunc('hour', event_timestamp) AS hour_start, count(DISTINCT ride_id)
        FROM ride_points WHERE ride_id IS NOT NULL GROUP BY ROLLUP (hour_start)
    """
    exact_counts = dict(sql(statement))
    assert dict(result("approx_distinct_rides").collect()) == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_approx_percentiles_within_rank_error(result, sql):
    finite_sql = (
        f"SELECT * FROM ({sensors.SENSOR_LINES_SQL}) WHERE isfinite(data_value)"
    )
    sorted_values = dict(
        sql(
            f"SELECT factory_code, list(data_value ORDER BY data_value) FROM ({finite_sql}) GROUP BY ALL"
        )
    )
    factories = result("approx_pressure_percentiles").collect()
    assert {row.factory_code: row.n_readings for row in factories} == {
        code: len(v) for code, v in sorted_values.items()
    }
    for code, n, *estimates in factories:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = range(
                bisect_left(sorted_values[code], estimate) + 1,
                bisect_right(sorted_values[code], estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 1 + 0.005 * n for rank in ranks)


def test_alert_text_includes_value_and_factory(result, sql):
    alerts = result("negative_pressure_alerts").collect()
    negative_sql = f"SELECT message_id, factory_code, data_value FROM ({sensors.SENSOR_LINES_SQL}) WHERE data_value < 0"
    assert_rows([alert[:3] for alert in alerts], sql(negative_sql))
    alert_pattern = re.compile(
        r"Received negative pressure value \((.*)\) from factory (.*)"
    )
    for alert in alerts:
        value, factory = alert_pattern.fullmatch(alert.alert_text).groups()
        assert (float(value), factory) == (alert.data_value, alert.factory_code)


def test_generated_readings_match_expected_distributions(result, sql):
    readings, [(n,)] = result("publish_test_readings").toPandas(), sql(
        "SELECT count(*) FROM sensor_messages"
    )
    assert sorted(readings.seq) == list(range(n))
    assert set(readings.variable_name) == {"pressureInBar"}
    for column, names in {
        "factory_code": [f"factory{number}" for number in range(1, 12) if number != 3],
        "machine_id": [f"machine{number}" for number in range(1, 13)],
    }.items():
        prob = 1 / len(names)
        tolerance = 5 * math.sqrt(prob * (1 - prob) / n)
        assert dict(readings[column].value_counts() / n) == pytest.approx(
            dict.fromkeys(names, prob), abs=tolerance
        )
    assert readings.data_value.mean() == pytest.approx(60, abs=5 * 12 / math.sqrt(n))
    assert readings.data_value.std() == pytest.approx(12, abs=5 * 12 / math.sqrt(2 * n))


def test_train_test_ratio_holds_across_id_ranges_and_currencies(result, sql):
    assignments = result("train_test_split").collect()
    ids = sorted(row[0] for row in assignments)
    is_train = {row[0]: row[1] == "train" for row in assignments}
    ids_by_currency = [
        group
        for (group,) in sql("SELECT list(payment_id) FROM payments GROUP BY currency")
    ]
    assert ids == sorted(sum(ids_by_currency, []))
    for segment in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :], *ids_by_currency):
        assert abs(
            sum(map(is_train.get, segment)) - 0.9 * len(segment)
        ) <= 1 + 1.5 * math.sqrt(len(segment))


def test_names_are_replaced_with_tokens(spark, result, sql):
    token = records.session_tokenizer(spark).token
    expected = [
        (token(name), job)
        for name, job in sql("SELECT * FROM person_jobs WHERE person_name IS NOT NULL")
    ]
    assert_rows(result("tokenize_parquet_files"), expected)


def test_cell_flow_rank_matches_reference_pagerank(result, sql):
    flows = [
        (row[:2], row[2:4], row[4]) for row in sql(maps.ORIGIN_DESTINATION_FLOWS_SQL)
    ]
    cells = {cell for flow in flows for cell in flow[:2]}
    departures = Counter()
    for origin, _, n_trips in flows:
        departures[origin] += n_trips
    weights = dict.fromkeys(cells, 1 / len(cells))
    for _ in range(20):
        teleport_mass = sum(
            weight * (0.15 if cell in departures else 1)
            for cell, weight in weights.items()
        )
        previous_weights, weights = weights, dict.fromkeys(
            cells, teleport_mass / len(cells)
        )
        for origin, destination, n_trips in flows:
            weights[destination] += (
                0.85 * previous_weights[origin] * n_trips / departures[origin]
            )
    assert_rows(
        result("cell_flow_rank"), [(*cell, weight) for cell, weight in weights.items()]
    )


def test_pickup_zones_are_compact_converged_and_use_nearest_centroid(result, sql):
    coords = {
        row[0]: row[1:]
        for row in sql(
            f"SELECT message_id, latitude, longitude FROM ({maps.PICKUPS_SQL})"
        )
    }
    pickups = result("pickup_zones").collect()
    assert sorted(row.message_id for row in pickups) == sorted(coords)
    points = np.array([coords[row.message_id] for row in pickups])
    centroids = np.array([row[2:] for row in pickups])
    zones = np.array([row.zone_id for row in pickups])
    sq_distances = ((points - centroids) ** 2).sum(axis=1)
    assert len({row[1:] for row in pickups}) == len(set(zones)) and set(zones) <= set(
        range(12)
    )
    assert np.allclose(
        sq_distances,
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1),
        atol=0,
    )
    assert sq_distances.sum() <= 0.15 * len(points) * points.var(axis=0).sum()
    assert (
        sum(
            (zones == z).sum() * points[zones == z].var(axis=0).sum()
            for z in set(zones)
        )
        >= 0.99 * sq_distances.sum()
    )


def test_fare_model_beats_median_baseline_on_held_out_trips(result, sql):
    scored_df = result("fare_model")
    paid_trips = sql(
        f"SELECT ride_id, fare FROM ({maps.TRIPS_SQL}) WHERE isfinite(fare) AND fare > 0"
    )
    assert_rows(scored_df.select("ride_id", "fare"), paid_trips)
    (_, test), (_, train) = scored_df.toPandas().groupby("subset")
    assert 0.84 <= len(train) / len(paid_trips) <= 0.96
    assert (test.fare - test.predicted_fare).abs().mean() <= 0.3 * (
        test.fare - train.fare.median()
    ).abs().mean()


def test_forecast_meets_auc_threshold_on_held_out_readings(result, sql):
    forecast_df = result("low_pressure_forecast")
    expected_sql = f"""
        SELECT message_id, data_value < 10 FROM ({sensors.READINGS_SQL}) WHERE isfinite(data_value)
        QUALIFY publish_time >= '2025-06-14 03:00'
            AND publish_time > min(publish_time) OVER (PARTITION BY factory_code, machine_id)
    """
    assert_rows(forecast_df.select("message_id", "is_bad"), sql(expected_sql))
    good_risks, bad_risks = (
        group.risk.to_numpy() for _, group in forecast_df.toPandas().groupby("is_bad")
    )
    assert (
        0 <= min(good_risks.min(), bad_risks.min())
        and max(good_risks.max(), bad_risks.max()) <= 1
    )
    assert (np.sign(np.subtract.outer(bad_risks, good_risks)).mean() + 1) / 2 >= 0.9


def test_forecast_does_not_leak_future_data(spark, data_dir):
    messages_df = read_table(spark, data_dir, "sensor_messages")
    truncated_df = messages_df.where(
        F.col("publish_time") < F.expr("TIMESTAMP_NTZ '2025-06-14 04:00:00'")
    )
    forecasts = (
        forecast_low_pressure(df, at(9 * 3_600)) for df in (truncated_df, messages_df)
    )
    truncated_risks, full_risks = (
        dict(forecast_df.drop("is_bad").collect()) for forecast_df in forecasts
    )
    assert truncated_risks and truncated_risks == pytest.approx(
        {message_id: full_risks[message_id] for message_id in truncated_risks}
    )
