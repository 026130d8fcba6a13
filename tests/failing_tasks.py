"""Run jobs with fault injection: every task that reads input fails partway through its first attempt.

This needs a separate Spark session with task retries enabled, so ``test_failing_tasks`` runs it in a subprocess.
The records and the secret are synthetic test data.
"""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.people import validate_export_lines
from pipekit.analytics.scores import Mean
from pipekit.jobs.records import write_validated_rows
from pipekit.operators.combiners import combine
from pipekit.operators.ordered import with_previous_row
from pipekit.operators.tokenization import HmacTokenizer
from pipekit.session import build_session, single_machine_settings
from pipekit.sources.shards import write_shards
from pipekit.streaming.run import StreamRun, Until
from pipekit.streaming.sinks import to_folder

N_ROWS = 600


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("machine lost")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def check_shards(numbers_df: DataFrame, folder: str) -> None:
    lines_df = numbers_df.select(F.format_string("%d;", "id"))
    for n_shards, newlines in ((0, True), (0, False), (4, True)):
        paths = write_shards(
            lines_df,
            f"{folder}/shards-{n_shards}-{newlines}",
            "",
            n_shards,
            "",
            newlines=newlines,
        )
        written_ids = "".join(Path(path).read_text() for path in paths).split(";")[:-1]
        assert sorted(map(int, written_ids)) == list(range(N_ROWS))


def check_tokenizing(numbers_df: DataFrame, folder: str) -> None:
    line_expr = "concat(id, if(id < 100, '', ',Ann,')) AS line_text"
    validated_df = validate_export_lines(
        numbers_df.selectExpr(
            "1 AS file_id", "id AS line_no", "'CSV' AS file_format", line_expr
        )
    )
    tokenizer = HmacTokenizer(["ssn"], b"made-up secret")
    reported_counts = write_validated_rows(
        validated_df, f"{folder}/people", "PARQUET", f"{folder}/dead", tokenizer
    )
    written_counts = [
        numbers_df.sparkSession.read.parquet(f"{folder}/{name}").count()
        for name in ("people", "dead")
    ]
    assert written_counts == list(reported_counts) == [N_ROWS - 100, 100]


def check_aggregates(numbers_df: DataFrame) -> None:
    assert (
        combine(numbers_df, [], "id", Mean(), "mean double").first().mean
        == (N_ROWS - 1) / 2
    )
    id_pairs = (
        with_previous_row(numbers_df, [], ["id"], [], rows_per_slice=20)
        .select("id", "previous.id")
        .collect()
    )
    assert sorted(id_pairs) == [(n, n - 1 if n else None) for n in range(N_ROWS)]


def check_streams(spark: SparkSession, folder: str) -> None:
    spark.range(0, N_ROWS, 1, 2).write.parquet(f"{folder}/topic")
    with StreamRun(spark, f"{folder}/checkpoint", Until.DRAINED) as run:
        messages_df = inject_task_failure(
            run.read_topic(f"{folder}/topic", "id bigint")
        )
        run.store(
            "own", messages_df.observe("seen", F.count("*").alias("n")), f"{folder}/own"
        )
        run.start("shared", messages_df, to_folder(spark, f"{folder}/shared"))
    assert run.counters["n"] == N_ROWS
    for name in ("own", "shared"):
        assert sorted(
            row.id for row in spark.read.parquet(f"{folder}/{name}").collect()
        ) == list(range(N_ROWS))


def main(folder: str) -> None:
    settings = {
        **single_machine_settings(cores=2, memory="1g"),
        "spark.master": "local[2, 2]",
        "spark.checkpoint.dir": f"{folder}/intermediate",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    spark = build_session("failing tasks", settings)
    numbers_df = inject_task_failure(spark.range(0, N_ROWS, 1, 2))
    check_shards(numbers_df, folder)
    check_tokenizing(numbers_df, folder)
    check_aggregates(numbers_df)
    check_streams(spark, folder)
