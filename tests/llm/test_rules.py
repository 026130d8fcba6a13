import math
import random

import pytest
from pyspark.sql import functions as F

from pipekit.functions.numbers import deterministic_uniform
from pipekit.llm import rules
from pipekit.llm.signals import SIGNALS
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_base_metrics_match_reference(spark):
    rng = random.Random(6)
    repeated_passage = generate_text("half", 25)
    texts = {
        n: "".join(rng.choices([*"ab#é<  \n\n\r\t", " ", "a b "], k=n))
        for n in range(400)
    }
    texts |= {
        500: generate_text(1, 49),
        501: generate_text(1, 50),
        502: f"{repeated_passage} {generate_text(2, 50)} {repeated_passage}",
    }
    texts |= {
        503: f"{repeated_passage} {generate_text(2, 49)} {repeated_passage}",
        504: generate_text(3, 90_000) * 2,
        **EDGE_CASE_TEXTS,
    }
    signals = rules.compute_quality_signals(
        corpus(spark, texts), stratum="doc_id"
    ).select("doc_id", *BASE_METRIC_COLUMNS)
    assert_rows(
        signals,
        [
            (doc_id, *by_hand.compute_base_metrics(text))
            for doc_id, text in texts.items()
        ],
    )


def test_binomial_bounds_are_exact():
    exact_cdf = sum(math.comb(200, n) * 0.05**n * 0.95 ** (200 - n) for n in range(5))
    assert rules.binomial_cdf(4, 200, 0.05) == pytest.approx(exact_cdf)
    assert rules.binomial_upper_bound(4, 200, exact_cdf) == pytest.approx(0.05)
    assert rules.binomial_upper_bound(0, 10**9, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 10**9), rel=1e-3
    )
    assert rules.binomial_upper_bound(3, 3, 0.05) == pytest.approx(1)


def test_false_rejection_rate_is_within_bound_for_every_stratum(spark):
    # High-quality code has many symbols, so a cutoff calibrated on prose would reject much of it.
    stratum = F.expr(
        "if(id % 1000 = 1, 'rare', if(id % 20 = 3, 'code', if(id % 2 = 0, 'prose', NULL)))"
    )
    is_good = deterministic_uniform(1, "label", "id") < 0.6
    noise = deterministic_uniform(1, "symbols", "id")
    n_symbols = F.when(~is_good, 25 + 200 * noise).otherwise(
        F.when(stratum == "code", 80).otherwise(10) * noise
    )
    counts = dict.fromkeys(SIGNALS, F.lit(0)) | {
        "n_words": F.lit(100),
        "word_chars": F.lit(500),
    }
    columns = {
        "doc_id": F.col("id"),
        "stratum": stratum,
        "base_failed": F.lit(False),
        "quality": is_good.cast("int"),
    }
    signals = spark.range(60_000).withColumns(
        columns | counts | {"n_symbols": n_symbols}
    )

    calibration = rules.calibrate_cutoffs(signals, signals.filter("id < 20000"))
    by_stratum = {row.stratum: row for row in calibration.collect()}
    cutoffs = {
        name: row.cutoffs.get("symbols_per_word") for name, row in by_stratum.items()
    }
    assert cutoffs == {"prose": 0.3, None: 0.3, "code": 1, "rare": None}
    assert by_stratum["code"].bound == pytest.approx(
        1 - (0.05 / 4) ** (1 / by_stratum["code"].n_good)
    )

    holdout_groups = rules.apply_quality_rules(
        signals.filter("id >= 20000"), calibration
    ).groupBy("stratum", "quality")
    rejection_rates = {
        row[:2]: row[2]
        for row in holdout_groups.agg(F.avg((~F.col("kept")).cast("int"))).collect()
    }
    assert all(rejection_rates[name, 1] <= 0.05 for name in cutoffs)
    assert (
        min(rejection_rates["prose", 0], rejection_rates[None, 0]) > 0.96
        and rejection_rates["code", 0] > 0.5
    )


def test_drops_low_quality_documents_and_evaluates_edge_case_rows_individually(
    spark, frame
):
    texts = {
        n: generate_text(n, 60).replace(" ", "## " if n % 5 == 0 else " ")
        for n in range(250)
    } | EDGE_CASE_TEXTS
    labels = frame(
        LABEL_SCHEMA,
        [
            *((n, int(n % 5 > 0)) for n in range(200)),
            (1, 1),
            (210, None),
            (None, 0),
            (900, 1),
        ],
    )
    documents = with_edge_case_rows(corpus(spark, texts), 1, texts[1]).withColumns(
        {"lang": F.lit("en"), "kept": F.lit("?")}
    )
    result = rules.drop_low_quality(documents, labels)
    rows = result.collect()
    assert_rows(
        [row[:1] for row in rows], zip([*(n for n in range(250) if n % 5), 1, None])
    )
    assert result.columns == documents.columns and {row.kept for row in rows} == {"?"}
    assert_conflicting_columns_preserved(result, rows)


def test_only_base_rules_apply_without_labels(spark, frame):
    documents, labels = corpus(spark, {1: "# " + generate_text(1, 60), 2: None}), frame(
        LABEL_SCHEMA, []
    )
    result = rules.evaluate_quality(documents, labels, stratum="doc_id")
    assert_rows(
        result.select("doc_id", "failed_rules", "kept"), [(1, [], True), (2, [], False)]
    )
    assert (
        rules.evaluate_quality(corpus(spark, {}), labels, stratum="doc_id").collect()
        == []
    )
