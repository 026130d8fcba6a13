"""Fit small models on full tables. A fitted model is a plain column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pipekit.functions.numbers import deterministic_uniform
from pipekit.sources.storage import truncate_lineage

# A residual of this multiple of the median absolute residual gets half weight (95% efficiency on Gaussian noise).
_CAUCHY_SCALE = 3.5
# A row gets half weight when its features are this many 5th-95th percentile ranges from their medians.
_LEVERAGE_RANGES = 10
_MAX_IRLS_ITERATIONS = 25
_SEEDING_PASSES = 3
_CANDIDATES_PER_CENTRE = 2
_SEEDING_ATTEMPTS = 16
_SEEDING_STEPS = 15
_CENTRE_DECIMALS = 9

Centres = list[tuple[float, ...]]


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label: str, tolerance: float = 0.05
) -> Column:
    """Fit a robust linear regression on all rows and return the prediction of ``label``, or 0 for empty input.

    Minimizes the Cauchy loss by iteratively reweighted least squares (IRLS), with one aggregation per
    iteration, until predictions change by less than ``tolerance`` times the median absolute residual.
    Rows with large residuals or high leverage are smoothly downweighted, so outliers cannot distort the fit.
    Materialize ``train_df`` first.
    """
    quantiles = train_df.approxQuantile([*features, label], [0.05, 0.5, 0.95], 0.001)
    if not all(quantiles):
        return F.lit(0.0)
    *feature_quantiles, (low, median, high) = quantiles
    offsets = [
        F.col(name) - p50 for name, (_, p50, _) in zip(features, feature_quantiles)
    ]
    distances = [
        offset / (p95 - p05)
        for offset, (p05, _, p95) in zip(offsets, feature_quantiles)
        if p95 > p05
    ]
    leverage = sum(
        ((distance / _LEVERAGE_RANGES) ** 4 for distance in distances), F.lit(0.0)
    )
    terms = [f"x{n}" for n in range(len(features) + 1)]
    design_df = train_df.select(F.lit(1.0), *offsets, label, 1 / (1 + leverage)).toDF(
        *terms, "y", "trust"
    )

    epsilon = 1e-9 * (abs(median) + high - low) or 1e-9
    coefs = np.array([median] + [0.0] * len(features))
    scale = max(high - low, epsilon)
    for _ in range(_MAX_IRLS_ITERATIONS):
        step, prediction_change, median_residual = _irls_step(
            design_df, terms, coefs, _CAUCHY_SCALE * scale
        )
        has_converged = (
            prediction_change <= max(tolerance * median_residual, epsilon)
            and scale <= 2 * median_residual
        )
        coefs = coefs + step
        is_exact_fit = scale <= epsilon
        scale = max(median_residual, epsilon)
        if has_converged or is_exact_fit:
            break
    return _linear_predictor(coefs[0], coefs[1:], offsets)


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the predicted probability that the boolean ``label`` is true.

    Duplicate rows are first aggregated into sample weights, so with rounded features the solver iterates
    over a small table. If only one class is present, returns the Laplace-smoothed positive rate.
    """
    counts_df = truncate_lineage(
        train_df.groupBy(*features, F.col(label).cast("double").alias("label")).count()
    )
    class_counts = dict(counts_df.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2))
    vectors_df = counts_df.withColumn("features", array_to_vector(F.array(*features)))
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        vectors_df
    )
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(
                model.intercept,
                model.coefficients.toArray(),
                list(map(F.col, features)),
            )
        )
    )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    k: int,
    seed: int = 0,
    tolerance: float = 0.002,
) -> Centres:
    """Fit k-means and return up to ``k`` centres. Materialize ``df`` first; it is scanned once per iteration.

    Runs Lloyd's algorithm on all points until the relative decrease in the sum of squared distances
    from updating the centres falls below ``tolerance``. Returns the final cluster means.
    """
    centres = _init_centres(df, features, id_col, k, seed)
    while centres:
        clusters = _compute_cluster_stats(df, features, centres)
        cost_reduction = sum(
            c.size * np.sum(np.subtract(c.mean, centres[c.number]) ** 2)
            for c in clusters
        )
        previous_centres, centres = centres, _canonicalize_centres(
            c.mean for c in clusters
        )
        if (
            cost_reduction <= tolerance * sum(c.cost for c in clusters)
            or centres == previous_centres
        ):
            break
    return centres


def nearest_centre(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the ``squared`` distance to the nearest centre and that centre's index, ``number``."""

    def squared_distance_sql(centre: Sequence[float]) -> str:
        offsets = (
            f"(`{name}` - {float(value)}D)" for name, value in zip(features, centre)
        )
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    candidates = (
        f"({squared_distance_sql(centre)} AS squared, {n} AS number)"
        for n, centre in enumerate(centres)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _irls_step(
    df: DataFrame, terms: Sequence[str], coefs: np.ndarray, scale: float
) -> tuple[np.ndarray, float, float]:
    """Return the coefficient update, weighted RMS prediction change and pre-update median absolute residual."""
    residual = F.col("y") - _linear_predictor(0, coefs, list(map(F.col, terms)))
    weighted_df = df.withColumn("r", residual).withColumn(
        "w", F.col("trust") / (1 + (F.col("r") / scale) ** 2)
    )
    products = ", ".join(f"sum(w * {a} * {b})" for a in terms for b in [*terms, "r"])
    sums, median_residual = weighted_df.selectExpr(
        f"array({products})", "percentile_approx(abs(r), 0.5)"
    ).first()
    gram, moments = np.hsplit(np.reshape(sums, (len(terms), -1)), [-1])
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    step = (
        np.linalg.lstsq(
            gram / np.outer(norms, norms), moments.ravel() / norms, rcond=1e-12
        )[0]
        / norms
    )
    return step, np.sqrt(abs(step @ gram @ step)) / norms[0], median_residual


def _linear_predictor(
    intercept: float, coefs: Sequence[float], terms: Sequence[Column]
) -> Column:
    return sum(
        (term * float(coef) for term, coef in zip(terms, coefs)),
        F.lit(float(intercept)),
    )


def _compute_cluster_stats(
    df: DataFrame, features: Sequence[str], centres: Centres
) -> list[Row]:
    """Assign points to their nearest centre and return ``size``, ``cost`` and ``mean`` per cluster ``number``."""
    assigned_df = df.select(
        *features, nearest_centre(features, centres).alias("nearest")
    )
    mean = F.array(*(F.avg(name) for name in features)).alias("mean")
    agg_exprs = F.count("*").alias("size"), F.sum("nearest.squared").alias("cost"), mean
    return sorted(assigned_df.groupBy("nearest.number").agg(*agg_exprs).collect())


def _canonicalize_centres(centres) -> Centres:
    """Round, deduplicate and sort centres so they do not depend on floating-point summation order."""
    return sorted(
        {
            tuple(round(float(value), _CENTRE_DECIMALS) for value in centre)
            for centre in centres
        }
    )


def _init_centres(
    df: DataFrame, features: Sequence[str], id_col: str, k: int, seed: int
) -> Centres:
    """Initialize centres with scalable k-means++ (Bahmani et al., 2012).

    Each pass over all points samples a few candidates, weighted by squared distance to the existing
    ones. The candidates' cluster means are then reclustered into at most ``k`` centres.
    """
    candidates: Centres = []
    for pass_index in range(_SEEDING_PASSES):
        weight = (
            nearest_centre(features, candidates)["squared"]
            if candidates
            else F.lit(1.0)
        )
        bucket = F.floor(
            deterministic_uniform(seed, f"seat {pass_index}", id_col)
            * (_CANDIDATES_PER_CENTRE * k)
        )
        sampling_key = F.try_divide(
            -F.log1p(-deterministic_uniform(seed, f"race {pass_index}", id_col)), weight
        )
        sample_df = df.groupBy(bucket).agg(
            F.min_by(F.array(*features), sampling_key).alias("centre")
        )
        candidates = _canonicalize_centres(
            [*candidates, *(row.centre for row in sample_df.collect() if row.centre)]
        )
        if not candidates:
            return []
    clusters = _compute_cluster_stats(df, features, candidates)
    means = np.round([c.mean for c in clusters], _CENTRE_DECIMALS)
    sizes = np.array([float(c.size) for c in clusters])
    rng = np.random.default_rng(seed)
    return min(
        _weighted_kmeans(means, sizes, k, rng) for _ in range(_SEEDING_ATTEMPTS)
    )[1]


def _weighted_kmeans(
    means: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centres]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(np.subtract.outer(p, c) ** 2 for p, c in zip(means.T, centres.T))

    centre_indices, sampling_weights = [], sizes
    while len(centre_indices) < k and sampling_weights.any():
        centre_indices.append(
            rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = sizes * squared_distances(means[centre_indices]).min(axis=1)
    centres = means[centre_indices]
    for _ in range(_SEEDING_STEPS):
        labels = np.unique(
            squared_distances(centres).argmin(axis=1), return_inverse=True
        )[1]
        sums = np.stack(
            [np.bincount(labels, sizes * values) for values in means.T], axis=1
        )
        centres = sums / np.bincount(labels, sizes)[:, None]
    return sizes @ squared_distances(centres).min(axis=1), _canonicalize_centres(
        centres
    )
