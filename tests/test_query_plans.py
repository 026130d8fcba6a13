"""Test the query plan properties that keep queries fast at scale."""

import re

import pytest
from pyspark.sql import functions as F

from pipekit.operators.ordered import with_previous_row
from pipekit.plans.catalog import named_queries
from pipekit.sources.storage import MIN_ROWS_PER_TASK, repartition_single_file
from tests.support import data_folder, get_physical_plan

QUERIES = named_queries()


@pytest.fixture
def plan(spark):
    return lambda name: get_physical_plan(
        QUERIES[name].run(spark, data_folder("sf0.001"))
    )


def count_shuffles(physical_plan):
    return len(re.findall(r"\bExchange ", physical_plan))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("decode_text_payloads", 0),
        ("partition_by_index", 0),
        ("payment_rate_lookup", 0),
        ("ride_event_time_windows", 0),
        ("tagged_outputs", 0),
        ("union_ride_feeds", 0),
        ("player_window_scores", 1),
        ("ride_feed_audit", 1),
        ("ride_path_lengths", 1),
        ("score_session_panes", 1),
        ("top_scores_per_player", 1),
    ],
)
def test_plan_has_no_extra_shuffles_or_python_udfs(plan, name, n_shuffles):
    physical_plan = plan(name)
    assert count_shuffles(physical_plan) == n_shuffles
    assert not re.search("Python|Arrow|Pandas", physical_plan)


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [("extreme_fares", 1), ("top_hobbies_per_job", 2), ("top_words_per_language", 1)],
)
def test_reused_results_scan_each_table_once(spark, name, n_tables):
    df = QUERIES[name].run(spark, data_folder("sf0.001"))
    df.collect()
    assert (
        get_physical_plan(df).split("== Initial Plan ==")[0].count("FileScan")
        == n_tables
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    df = QUERIES["extreme_fares"].run(spark, data_folder("sf0.001"))
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert re.search(r"PushedFilters: .*EqualTo\(ride_status,dropoff\)", formatted_plan)
    assert (
        "ReadSchema: struct<message_id:bigint,ride_id:string,meter_reading:double,ride_status:string>"
        in formatted_plan
    )


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_scores_per_player"))
    assert plan("extreme_fares").count("TakeOrderedAndProject") == 2


def test_json_is_parsed_once_except_for_conditional_string_type_checks(spark):
    df = QUERIES["union_ride_feeds"].run(spark, data_folder("sf0.001"))
    optimized_plan = df._jdf.queryExecution().optimizedPlan().toString()
    n_guarded = optimized_plan.count(
        "THEN (static_invoke(SchemaOfVariant.schemaOfVariant(from_json("
    )
    assert (optimized_plan.count("from_json(") - n_guarded, n_guarded) == (1, 3)


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark):
    def uses_pre_aggregation(df):
        physical_plan = get_physical_plan(
            with_previous_row(df, [], ["n"], [], rows_per_slice=100)
        )
        return "Exchange hashpartitioning(n#" in physical_plan

    numbers_df = spark.range(30_000)
    assert uses_pre_aggregation(
        numbers_df.select(
            F.when(F.col("id") < 10_000, 0).otherwise(F.col("id")).alias("n")
        )
    )
    assert not uses_pre_aggregation(numbers_df.select((F.col("id") * 2).alias("n")))


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(MIN_ROWS_PER_TASK, 1), (5 * MIN_ROWS_PER_TASK, 5)]
)
def test_only_large_single_row_group_is_repartitioned(
    spark, tmp_path, path, n_rows, n_tasks
):
    spark.range(0, n_rows, 1, 1).write.parquet(path("rows"))
    file_path = str(next(tmp_path.glob("rows/*.parquet")))
    df = spark.read.parquet(file_path)
    partition_counts = (
        repartition_single_file(df, file_path)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert [row["count"] for row in partition_counts] == [MIN_ROWS_PER_TASK] * n_tasks
    assert repartition_single_file(df, path("rows")) is df
