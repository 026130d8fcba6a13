"""A streaming job defined by a SQL statement."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from pipekit.analytics.rides import POINT_SCHEMA, POINTS_VIEW
from pipekit.functions.columns import named
from pipekit.functions.time import epoch_micros, from_instant
from pipekit.sources.commits import VersionedFolder
from pipekit.sources.tables import TableAppender, create_table
from pipekit.streaming.run import StreamRun
from pipekit.streaming.sinks import to_table, to_versions
from pipekit.streaming.windows import ALLOWED_DELAY_SECONDS, with_watermark

_QUERY_NAME = "statement"
_UNSUPPORTED_OUTPUT_MODE_ERROR = "STREAMING_OUTPUT_MODE.UNSUPPORTED_OPERATION"


def run_statement(
    run: StreamRun,
    statement: str,
    subscription: str,
    table: str,
    view: str = POINTS_VIEW,
    schema: str = POINT_SCHEMA,
    time: str = "event_timestamp",
    allowed_delay: float | None = ALLOWED_DELAY_SECONDS,
) -> None:
    """Run a SQL statement over a topic and append the results to a table, creating it if needed.

    The statement may filter the topic, join it to catalog tables, and group it by
    ``window(<time>, '1 minute')``. Timestamps are stored as UTC. The defaults are for ride points.

    :param view: name of the temporary view that exposes the topic to the statement.
    :param time: the topic's event-time column.
    :param allowed_delay: watermark delay in seconds. If ``None``, rows are included regardless of
        event time, and aggregates are appended when the job is drained.
    """
    messages = run.read_topic(subscription, schema)
    if allowed_delay is None:
        messages.withColumn(
            time, F.timestamp_micros(epoch_micros(time))
        ).createOrReplaceTempView(view)
    else:
        with_watermark(run, messages, time, allowed_delay).createOrReplaceTempView(view)
    results = run.spark.sql(statement)
    timestamp_columns = [
        field.name
        for field in results.schema
        if isinstance(field.dataType, TimestampType)
    ]
    results = results.withColumns(
        {name: from_instant(named(name)) for name in timestamp_columns}
    )
    create_table(run.spark, table, results.schema)
    try:
        run.start(_QUERY_NAME, results, to_table(run.spark, table))
    except AnalysisException as exc:
        if (
            allowed_delay is not None
            or exc.getCondition() != _UNSUPPORTED_OUTPUT_MODE_ERROR
        ):
            raise
        _append_final_aggregates(run, results, table)


def _append_final_aggregates(run: StreamRun, aggregates: DataFrame, table: str) -> None:
    """Run the query in complete mode and append the latest snapshot to the table when the job is drained.

    Without a watermark, no aggregate is final until the stream ends.
    """
    versions = VersionedFolder(run.spark, f"{run.checkpoint}/results/{_QUERY_NAME}")

    def append_latest_snapshot() -> None:
        if (latest_version := versions.latest()) is not None:
            snapshot_df = run.spark.read.schema(aggregates.schema).parquet(
                versions.folder(latest_version)
            )
            TableAppender(run.spark, table).append(
                snapshot_df, f"{run.job_id}_{_QUERY_NAME}"
            )

    run.start(_QUERY_NAME, aggregates, to_versions(versions), mode="complete")
    run.when_drained(append_latest_snapshot)
