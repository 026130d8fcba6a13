import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pipekit.operators.learning import fit_kmeans, fit_linear, fit_logistic
from pipekit.operators.sketches import distinct_sketches, merge_distinct_sketches

POINT_SCHEMA = "id bigint, x double, y double"


def test_linear_regression_is_robust_to_outliers_and_constant_features(frame):
    examples = [(float(n), 1.0, 3.0 + 2 * n) for n in range(200)] + [
        (5.0, 1.0, 1e12),
        (1e9, 1.0, 4.0),
    ]
    prediction = fit_linear(
        frame("a double, b double, y double", examples), ["a", "b"], "y"
    )
    holdout_df = frame("a double, b double", [(500.0, 1.0)])
    assert holdout_df.select(prediction).first()[0] == pytest.approx(1_003, rel=1e-4)


def test_linear_regression_recovers_slope_when_most_labels_are_identical(frame):
    examples = [(0.0, 5.0)] * 970 + [(float(n), 5.0 + 2 * n) for n in range(1, 31)]
    prediction = fit_linear(frame("a double, y double", examples), ["a"], "y")
    assert frame("a double", [(50.0,)]).select(prediction).first()[0] == pytest.approx(
        105
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], 0.0), ([(1.0, 7.0)], 7.0), ([(1.0, 7.0), (2.0, 7.0)], 7.0)],
)
def test_linear_regression_handles_empty_and_tiny_training_sets(
    frame, examples, expected
):
    prediction = fit_linear(frame("a double, y double", examples), ["a"], "y")
    assert frame("a double", [(1.0,)]).select(prediction).first()[0] == pytest.approx(
        expected
    )


def test_logistic_regression_recovers_class_probabilities(spark, frame):
    df = spark.range(2_000).select(
        (F.col("id") % 2).cast("double").alias("a"), (F.col("id") % 20).alias("n")
    )
    probability = fit_logistic(
        df.withColumn("y", F.expr("n = 0 OR (a = 1 AND n < 17)")), ["a"], "y"
    )
    probabilities = [
        row[0]
        for row in frame("a double", [(0.0,), (1.0,)]).select(probability).collect()
    ]
    assert probabilities == pytest.approx([0.1, 0.8], abs=0.01)
    no_positives_probability = fit_logistic(
        df.withColumn("y", F.lit(False)), ["a"], "y"
    )
    assert 0 <= df.select(F.max(no_positives_probability)).first()[0] < 0.01


def test_kmeans_finds_small_distant_clusters_and_is_deterministic(frame):
    rng = random.Random(7)
    clusters = [((0, 0), 20_000), ((10, 0), 5_000), ((0, 10), 500), ((900, 900), 2)]
    points = [
        (rng.gauss(x, 0.5), rng.gauss(y, 0.5))
        for (x, y), size in clusters
        for _ in range(size)
    ]
    points_df = frame(POINT_SCHEMA, [(n, *point) for n, point in enumerate(points)])
    centroids = fit_kmeans(points_df, ["x", "y"], "id", 4)
    assert all(
        np.linalg.norm(np.subtract(centroids, true_mean), axis=1).min() < 1
        for true_mean, _ in clusters
    )
    labels = np.linalg.norm(np.array(points)[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.allclose(
        [np.array(points)[labels == label].mean(axis=0) for label in range(4)],
        centroids,
        atol=1e-8,
    )
    assert fit_kmeans(points_df.repartition(5), ["x", "y"], "id", 4) == centroids


@pytest.mark.parametrize(
    "places", [[], [(1.0, 2.0)] * 3, [(0.1, 0.2), (0.1, 0.2), (0.1, 0.2), (5.0, 5.0)]]
)
def test_kmeans_with_fewer_distinct_points_than_clusters(frame, places):
    points_df = frame(POINT_SCHEMA, [(n, *point) for n, point in enumerate(places)])
    assert fit_kmeans(points_df, ["x", "y"], "id", 12) == sorted(set(places))


def test_merged_sketches_count_overlapping_values_once(spark, frame):
    df = spark.range(90_000).select(
        (F.col("id") % 3).alias("k"), F.floor(F.col("id") / 2).cast("string").alias("v")
    )
    sketch_df = distinct_sketches(
        df.union(frame("k bigint, v string", [(9, ""), (9, None), (8, None)])),
        ["k"],
        "v",
    )
    estimates = dict(sketch_df.select("k", "n_distinct").collect())
    assert estimates == pytest.approx({0: 30_000, 1: 30_000, 2: 30_000, 9: 1}, rel=0.03)
    assert merge_distinct_sketches(sketch_df, []).first().n_distinct == pytest.approx(
        45_001, rel=0.03
    )
