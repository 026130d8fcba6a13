import math
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pipekit.analytics.scores import Mean
from pipekit.analytics.words import clean_tokens
from pipekit.operators.combiners import Combiner, Reducer, combine
from pipekit.operators.joins import BROADCAST_ROWS
from pipekit.operators.side_inputs import SideTable
from pipekit.operators.user_code import (
    BundleStep,
    RowStep,
    TaggedRow,
    apply_function,
    apply_step,
    generate_outputs,
    generate_rows,
)
from pipekit.session import session_settings
from tests.support import assert_rows


def make_logging_step(folder, should_fail, base_class=BundleStep):
    class LoggingStep(base_class):
        def log(self, event):
            with open(f"{folder}/{TaskContext.get().partitionId()}.log", "a") as file:
                file.write(event)

        def setup(self):
            self.log("<")

        def start_bundle(self):
            self.log("(")

        def process(self, values):
            if should_fail:
                raise RuntimeError("out of order")
            self.log(str(len(values)))
            return (
                [(0,)] * values["id"]
                if base_class is RowStep
                else [str(value) for value in values.to_pylist()]
            )

        def finish_bundle(self):
            self.log(")")

        def teardown(self):
            self.log(">")

    return LoggingStep()


def test_hooks_run_per_task_and_per_bundle(spark, tmp_path):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        df = spark.range(0, 10, 1, 2).select(
            "id", apply_step(make_logging_step(tmp_path, False), "id", "string")
        )
        assert_rows(df, [(n, str(n)) for n in range(10)])
    assert [log.read_text() for log in tmp_path.glob("*.log")] == ["<(2)(2)(1)>"] * 2


def test_row_step_runs_hooks_and_emits_zero_or_more_rows(spark, tmp_path):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert (
            generate_rows(
                spark.range(0, 5, 1, 1),
                make_logging_step(tmp_path, False, RowStep),
                "n int",
            ).count()
            == 10
        )
    assert Path(tmp_path, "0.log").read_text() == "<(11)(11)(1)>"


def test_clean_tokens_applies_step_to_each_token(frame):
    class ReverseStep(BundleStep):
        def process(self, values):
            return [text[::-1] for text in values.to_pylist()]

    tokens_df = clean_tokens(
        frame("line_text string", [("One,  two three",)]), ReverseStep(), "reversed"
    )
    assert_rows(
        tokens_df,
        [(1, "one", "eno"), (2, "", ""), (3, "two", "owt"), (4, "three", "eerht")],
    )


def test_tagged_outputs_are_generated_in_single_pass(spark, path):
    n_calls = spark.sparkContext.accumulator(0)

    def route(row):
        n_calls.add(1)
        yield (row["id"],)
        if row["id"] % 2:
            yield TaggedRow("odd", (-row["id"],))

    outputs = generate_outputs(
        spark.range(4), route, "n bigint", ["odd", "unused"], path("out")
    )
    assert {
        tag: sorted(row.n for row in df.collect()) for tag, df in outputs.items()
    } == {
        "main": [0, 1, 2, 3],
        "odd": [-3, -1],
        "unused": [],
    }
    assert n_calls.value == 4
    with pytest.raises(Exception, match="The tag 'odd' is not among"):
        generate_rows(spark.range(4), route, "n bigint", tags=["even"]).collect()


def test_streaming_user_code_receives_complete_side_tables(
    spark, frame, feed, run_job, path, stored
):
    def describe(row, names, sizes, unit):
        yield (f"{names.get(row['id'])} {sum(sizes)} {unit}",)

    lookup_df = frame("id bigint, name string", [(1, "one"), (2, "two")])
    side_inputs = {
        "names": SideTable.as_dict(lookup_df),
        "sizes": SideTable.as_list(lookup_df.select("id")),
        "unit": SideTable.as_value(frame("unit string", [("kg",)])),
    }
    topic = feed("id bigint")
    topic.publish((2,), (3,))

    def job(run):
        described_df = generate_rows(
            run.read_topic(topic.address, "id bigint"),
            describe,
            "text string",
            side_inputs,
        )
        run.store("described", described_df, path("out"))

    run_job(job)
    assert_rows(stored("out"), [("two 3 kg",), ("None 3 kg",)])


def test_rejects_invalid_side_tables(spark):
    invalid_tables = {
        "too large": SideTable.as_list(spark.range(BROADCAST_ROWS + 1)),
        "more than once": SideTable.as_dict(spark.range(2).select(F.lit("key"), "id")),
        "needs one row": SideTable.as_value(spark.range(2)),
    }
    for expected_error, side_table in invalid_tables.items():
        with pytest.raises(ValueError, match=expected_error):
            generate_rows(
                spark.range(1), lambda row, side: [], "n int", {"side": side_table}
            )


def test_teardown_runs_after_failure(spark, tmp_path):
    with pytest.raises(Exception, match="out of order"):
        spark.range(0, 3, 1, 1).select(
            apply_step(make_logging_step(tmp_path, True), "id", "string")
        ).collect()
    assert re.fullmatch(r"<\(>", Path(tmp_path, "0.log").read_text())


def test_apply_function_preserves_bigint_precision_with_nulls(frame):
    large_int = 2**59 + 1
    df = frame("a bigint, b bigint", [(large_int, 10), (None, 10), (-3, 10)])
    assert_rows(
        df.select(apply_function(lambda a, b: a * b, "bigint", "a", "b")),
        [(large_int * 10,), (None,), (-30,)],
    )


def test_generator_emits_zero_or_more_rows(frame):
    def generate_sequence(row, label):
        return None if row["n"] is None else ((label, n) for n in range(row["n"]))

    df = frame("n int", [(0,), (None,), (2,), (25_000,)])
    expected = [("x", n) for n in [0, 1, *range(25_000)]]
    assert_rows(
        generate_rows(df, generate_sequence, "label string, n int", {"label": "x"}),
        expected,
    )


@pytest.mark.parametrize(("n_partitions", "open_accumulators"), [(1, 1_000), (7, 1)])
def test_mean_weights_partial_aggregates_by_count(
    frame, n_partitions, open_accumulators
):
    records = [([None, "", "a", "a", "a"][n % 5], n**3) for n in range(300)] + [
        ("only null", None),
        ("a", None),
    ]
    groups = defaultdict(list)
    for key, value in records:
        groups[key] += [value] * (value is not None)
    df = frame("k string, v bigint", records).repartition(n_partitions)
    expected = [
        (key, sum(group) / len(group) if group else None)
        for key, group in groups.items()
    ]
    assert_rows(
        combine(df, ["k"], "v", Mean(), "mean double", open_accumulators), expected
    )
    assert_rows(
        combine(df, [], "v", Mean(), "mean double"),
        [(sum(n**3 for n in range(300)) / 300,)],
    )


def test_combine_empty_input_returns_one_global_row_and_no_grouped_rows(frame):
    df = frame("k string, v bigint", [])
    assert combine(df, [], "v", Mean(), "mean double").collect() == [(None,)]
    assert combine(df, ["k"], "v", Mean(), "mean double").collect() == []


def test_reducer_is_applied_to_single_value_groups(frame):
    df = frame(
        "k double, v bigint",
        [(1.0, -6), (2.0, 0), (math.nan, 12), (math.nan, -18), (None, None)],
    )
    result_df = combine(
        df, ["k"], "v", Reducer(lambda values: math.gcd(*values)), "step bigint"
    )
    assert_rows(result_df, [(1.0, 6), (2.0, 0), (math.nan, 6), (None, None)])


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    class AccumulatorCounter(Combiner):
        def start(self):
            return 0

        def add(self, accumulator, value):
            return 1

        def merge(self, accumulators):
            return sum(accumulators)

        def finish(self, accumulator):
            return accumulator

    df = spark.range(0, 60_000, 1, 3).withColumn("k", F.lit("hot"))
    assert combine(
        df, ["k"], "id", AccumulatorCounter(), "n_accumulators int"
    ).collect() == [("hot", 3)]
