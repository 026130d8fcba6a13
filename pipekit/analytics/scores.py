"""Validation and aggregation of players' game scores."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.functions.time import from_epoch_seconds
from pipekit.operators.combiners import Combiner
from pipekit.operators.panes import PaneSpec
from pipekit.operators.side_inputs import side_top, side_value
from pipekit.operators.user_code import TaggedRow

SCORE_SCHEMA = "score_id bigint, player string, score bigint, epoch_seconds bigint"
# Output schema and tags for ``check_score``.
FINDING_SCHEMA = "score_id bigint, field_name string, field_value bigint"
MISSING, OUT_OF_RANGE = "missing", "out_of_range"


class Mean(Combiner):
    """Arithmetic mean combiner. Accumulates a sum and a count, since averaging partial means would be incorrect."""

    def start(self) -> tuple:
        return 0, 0

    def add(self, accumulator: tuple, value: float) -> tuple:
        return self.add_all(accumulator, [value])

    def add_all(self, accumulator: tuple, values: list) -> tuple:
        return accumulator[0] + sum(values), accumulator[1] + len(values)

    def merge(self, accumulators: Sequence[tuple]) -> tuple:
        return tuple(map(sum, zip(*accumulators)))

    def finish(self, accumulator: tuple) -> float | None:
        total, n_values = accumulator
        return total / n_values if n_values else None


def check_score(
    row: dict, max_score: int, min_time: int
) -> Iterator[tuple | TaggedRow]:
    """Yield a tagged row for each validation error, or the score itself if the row is valid."""
    score_id = row["score_id"]
    score = row["score"]
    event_time = row["epoch_seconds"]
    errors = [
        (MISSING, name)
        for name in ("player", "score", "epoch_seconds")
        if row[name] is None
    ]
    if score is not None and score > max_score:
        errors.append((OUT_OF_RANGE, "score"))
    if event_time is not None and event_time < min_time:
        errors.append((OUT_OF_RANGE, "epoch_seconds"))
    yield from (TaggedRow(tag, (score_id, name, row[name])) for tag, name in errors)
    if not errors:
        yield score_id, "", score


def scored_at() -> Column:
    """Convert a score's ``epoch_seconds`` to a timestamp."""
    return from_epoch_seconds("epoch_seconds")


def pane_rule(pane_size: int, gap_seconds: float) -> PaneSpec:
    """Build the pane spec for scores, keyed by player. Input rows must have a ``scored_at`` timestamp column."""
    return PaneSpec(
        "player", "scored_at", "score_id", ["score"], pane_size, gap_seconds
    )


def pane_subtotals(panes: DataFrame) -> DataFrame:
    """Compute each pane's row count and total score. The total is null if the pane has no non-null scores."""
    scores = F.array_compact("rows.score")
    total = F.when(
        F.size(scores) > 0,
        F.aggregate(scores, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )
    n_rows = F.size("rows").alias("n_rows")
    return panes.select(
        "player",
        "session_start",
        "pane_index",
        n_rows,
        "complete",
        total.alias("total_score"),
    )


def compare_with_overall_scores(
    scores: DataFrame, n_top_scores: int = 100
) -> DataFrame:
    """Add ``times_mean`` (the score divided by the global mean) and ``leaders_above`` (how many of the
    ``n_top_scores`` highest scores exceed it)."""
    score = F.col("score")
    top_scores = F.col("_leaders")
    side_inputs = {
        "_mean": side_value(scores, F.avg(score)),
        "_leaders": side_top(scores, "score", n_top_scores),
    }
    n_higher = F.when(
        score < F.try_element_at(top_scores, F.lit(-1)), F.size(top_scores)
    ).when(
        score.isNotNull(),
        F.size(F.filter(top_scores, lambda top_score: top_score > score)),
    )
    metrics = {"times_mean": F.try_divide(score, "_mean"), "leaders_above": n_higher}
    return scores.withColumns(side_inputs).withColumns(metrics).drop(*side_inputs)
