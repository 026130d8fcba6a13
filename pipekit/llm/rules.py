"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The labelled documents are split into two sets. The *tuning* set selects the best cutoff for each rule and
orders the calibration steps from no filtering up to those cutoffs. Each stratum then runs an exact binomial
test on each step in that order, using its good documents in the *holdout* set, and stops before the first
step that fails (Angelopoulos et al., *Learn then Test*, 2021). Fixed-sequence testing corrects for multiple
steps, and a Bonferroni correction accounts for multiple strata.

With the configured confidence, the combined false rejection rate of the cutoffs is within the configured
limit in all strata simultaneously. The rate is measured over good documents that pass the base rules.
The guarantee assumes that the labels are a random sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.numbers import deterministic_uniform
from pipekit.llm.corpus import resolve_labels, staging, store, text_or_empty
from pipekit.llm.signals import SIGNALS, text_signals
from pipekit.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Rule(NamedTuple):
    """Rejects a document if the ratio of two of its signals is above a cutoff.

    :param cutoffs: candidate cutoffs, ordered from most lenient to strictest.
    """

    name: str
    numerator: str
    denominator: str
    cutoffs: Sequence[float]

    @property
    def value(self) -> Column:
        """The signal ratio, or zero for empty text."""
        return F.col(self.numerator) / F.greatest(self.denominator, F.lit(1))


RULES = (
    Rule(
        "symbols_per_word",
        "n_symbols",
        "n_words",
        (2, 1, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02),
    ),
    Rule("capital_share", "n_capitals", "word_chars", (0.8, 0.6, 0.4, 0.3, 0.2, 0.1)),
    Rule(
        "repeated_word_share",
        "n_repeat_words",
        "n_words",
        (0.45, 0.4, 0.35, 0.3, 0.2, 0.1),
    ),
    Rule(
        "repeated_line_share", "n_dup_lines", "n_lines", (0.7, 0.5, 0.4, 0.3, 0.2, 0.1)
    ),
    Rule("chars_per_word", "word_chars", "n_words", (30, 20, 15, 12, 10, 9, 8)),
    Rule("words_per_char", "n_words", "word_chars", (0.7, 0.5, 0.4, 0.33)),
)


@dataclass(frozen=True)
class Guarantee:
    """Limits the false rejection rate in every stratum to ``max_false_rejection``, with the given ``confidence``.

    :param tuning_share: the fraction of labels used to order the calibration steps. The rest is the holdout set.
    :param rejection_cost: the number of bad documents a cutoff must reject to offset one false rejection.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    tuning_share: float = 0.25
    rejection_cost: float = 3.0

    def __post_init__(self):
        if not all(
            0 < value < 1
            for value in (self.max_false_rejection, self.confidence, self.tuning_share)
        ):
            raise ValueError("Shares and probabilities must lie between 0 and 1")


class _CalibrationStep(NamedTuple):
    rule: Rule
    cutoff: float

    @property
    def rejects(self) -> Column:
        return self.rule.value > self.cutoff


def compute_quality_signals(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, ``text_signals`` counts, a ``base_failed`` flag for text
    that is too short or too repetitive, and the original row as a ``document`` struct.
    """
    signals = text_signals(text_or_empty()).alias("signals")
    signals_df = documents.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        signals,
        F.struct("*").alias("document"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    flattened = signals_df.select("doc_id", "stratum", "signals.*", "document")
    return flattened.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    signals_df: DataFrame,
    labels: DataFrame,
    guarantee: Guarantee = Guarantee(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate a ``cutoffs`` map, keyed by rule name, for each ``stratum`` from ``quality`` labels (1 for good).

    Also returns the number of good holdout documents (``n_good``), how many of them the cutoffs reject
    (``n_rejected``), and the exact upper confidence ``bound`` on the false rejection rate. Null is treated as
    its own stratum. A stratum with too few labels to meet the guarantee gets no cutoffs and a bound of zero.
    Duplicate rows and labels are counted once.
    """
    base_passed = signals_df.filter("NOT base_failed").select(
        "doc_id", "stratum", *SIGNALS
    )
    is_tuning = deterministic_uniform(0, "tuning", "doc_id") < guarantee.tuning_share
    with staging(signals_df.sparkSession) as stage:
        labelled = stage(
            base_passed.join(resolve_labels(labels, "quality"), "doc_id").distinct()
        )
        steps = _order_steps(
            labelled.filter(is_tuning), rules, guarantee.rejection_cost
        )

        first_rejecting_step = F.coalesce(
            *(F.when(step.rejects, n) for n, step in enumerate(steps, 1)),
            F.lit(len(steps) + 1)
        )
        holdout = labelled.filter(~is_tuning & (F.col("label") == 1)).withColumn(
            "first_step", first_rejecting_step
        )
        rejection_counts = F.array(
            *(F.count_if(F.col("first_step") <= n) for n in range(len(steps) + 1))
        )
        strata = stage(
            holdout.groupBy("stratum").agg(
                F.count("*").alias("n_good"), rejection_counts.alias("losses")
            )
        )
        alpha = (1 - guarantee.confidence) / max(strata.count(), 1)

        @F.udf(
            returnType="cutoffs map<string, double>, n_rejected bigint, bound double",
            useArrow=False,
        )
        def calibrate_stratum(
            n_good: int, rejection_counts: list[int]
        ) -> tuple[dict[str, float], int, float]:
            def passes_binomial_test(n_rejected: int) -> bool:
                return (
                    binomial_cdf(n_rejected, n_good, guarantee.max_false_rejection)
                    <= alpha
                )

            n_valid_steps = len(
                list(takewhile(passes_binomial_test, rejection_counts[1:]))
            )
            cutoffs = {
                step.rule.name: float(step.cutoff) for step in steps[:n_valid_steps]
            }
            return (
                cutoffs,
                rejection_counts[n_valid_steps],
                (
                    binomial_upper_bound(rejection_counts[n_valid_steps], n_good, alpha)
                    if n_valid_steps
                    else 0.0
                ),
            )

        calibrated = strata.withColumn(
            "certificate", calibrate_stratum("n_good", "losses")
        )
        return store(calibrated.select("stratum", "n_good", "certificate.*"))


def apply_quality_rules(
    signals_df: DataFrame, calibration: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Apply each stratum's cutoffs to its rows, adding a ``failed_rules`` array and a ``kept`` flag.

    A value equal to its cutoff passes. In a stratum without cutoffs only the base rules apply.
    """
    joined = lookup_join(
        signals_df,
        calibration.select("stratum", "cutoffs"),
        ["stratum"],
        "left",
        null_safe=True,
    )
    violations = (
        F.when(rule.value > F.try_element_at("cutoffs", F.lit(rule.name)), rule.name)
        for rule in rules
    )
    evaluated = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*violations))
    ).drop("cutoffs")
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Calibrate and apply the quality rules, returning each input row's signals and results without its text.

    Null or empty text has no words and fails the base rules. Duplicate rows and rows with a null id are
    evaluated like any other row.
    """
    signals_df = store(compute_quality_signals(documents, stratum).drop("document"))
    return apply_quality_rules(
        signals_df, calibrate_cutoffs(signals_df, labels, guarantee)
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Signals are computed twice to avoid shuffling text."""
    signals_df = compute_quality_signals(documents, stratum)
    return (
        apply_quality_rules(
            signals_df, calibrate_cutoffs(signals_df, labels, guarantee)
        )
        .filter("kept")
        .select("document.*")
    )


def binomial_cdf(n_successes: int, n_trials: int, rate: float) -> float:
    """The exact probability of ``n_hits`` or fewer, for a rate strictly between 0 and 1."""
    k = np.arange(n_successes + 1)
    log_coefficients = np.concatenate(
        [[0], np.cumsum(np.log((n_trials - k[:-1]) / k[1:]))]
    )
    return math.exp(
        np.logaddexp.reduce(
            log_coefficients + k * math.log(rate) + (n_trials - k) * math.log1p(-rate)
        )
    )


def binomial_upper_bound(n_successes: int, n_trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which the CDF at ``n_successes`` equals ``alpha``."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if binomial_cdf(n_successes, n_trials, mid) > alpha
            else (low, mid)
        )
    return high


def _order_steps(
    tuning_set: DataFrame, rules: Sequence[Rule], rejection_cost: float
) -> list[_CalibrationStep]:
    """Return the calibration steps up to each rule's best cutoff, in ascending order of false rejections."""
    rejection_counts = (
        F.array(*(F.count_if(rule.value > cutoff) for cutoff in rule.cutoffs)).alias(
            rule.name
        )
        for rule in rules
    )
    counts_by_label = {
        row.label: row
        for row in tuning_set.groupBy("label").agg(*rejection_counts).collect()
    }
    if len(counts_by_label) < 2:
        return []
    candidates = []
    for rule_idx, rule in enumerate(rules):
        n_bad, n_good = (
            np.array(counts_by_label[label][rule.name]) for label in (0, 1)
        )
        gains = n_bad - rejection_cost * n_good
        if gains.max() > 0:
            # Break ties with the middle cutoff, which has the widest margin from both good and bad documents.
            best_indices = np.flatnonzero(gains == gains.max())
            candidates += [
                (n_good[cutoff_idx], cutoff_idx, rule_idx)
                for cutoff_idx in range(best_indices[(len(best_indices) - 1) // 2] + 1)
            ]
    return [
        _CalibrationStep(rules[rule_idx], rules[rule_idx].cutoffs[cutoff_idx])
        for _, cutoff_idx, rule_idx in sorted(candidates)
    ]
