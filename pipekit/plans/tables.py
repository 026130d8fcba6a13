"""Input table schemas and readers, and a workspace for intermediate query outputs."""

from pyspark.sql import DataFrame, SparkSession

from pipekit.analytics import payments, people, rides, scores, sensors
from pipekit.sources import topics
from pipekit.sources.schemas import parse_compact_schema, schema_as_json
from pipekit.sources.storage import (
    new_work_folder_path,
    repartition_single_file,
    generate_unique_name,
    write_text_atomic,
)
from pipekit.sources.tables import create_dataset
from pipekit.streaming.run import StreamRun, Until

_ARRIVAL_FIELD = "arrival_time timestamp_ntz"
SCHEMAS = {
    "ride_points": f"{rides.POINT_SCHEMA}, {_ARRIVAL_FIELD}",
    "ride_messages": f"{topics.MESSAGE_SCHEMA}, {_ARRIVAL_FIELD}",
    "sensor_messages": f"{sensors.MESSAGE_SCHEMA}, {_ARRIVAL_FIELD}",
    "text_messages": f"{topics.MESSAGE_SCHEMA}, {_ARRIVAL_FIELD}",
    "text_lines": "file_id bigint, line_no bigint, lang string, line_text string",
    "person_lines": people.EXPORT_LINE_SCHEMA,
    "person_jobs": "person_name string, job string",
    "person_hobbies": "person_name string, hobby string",
    "payments": payments.PAYMENT_SCHEMA,
    "exchange_rates": payments.RATE_SCHEMA,
    "rate_ticks": payments.TICK_SCHEMA,
    "game_scores": scores.SCORE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_table``, repartitioning single-file input so expensive parsing uses all cores."""
    return repartition_single_file(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


class Workspace:
    """A new subdirectory of the shared directory for one query's outputs and checkpoints."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_work_folder_path(spark, label)

    def path(self, name: str) -> str:
        """Return the path to ``name`` within the workspace."""
        return f"{self._folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a Parquet output from the workspace."""
        return self._spark.read.parquet(self.path(name))

    def table(self, name: str) -> str:
        """Create a new dataset in the workspace and return the table name qualified with it."""
        dataset = generate_unique_name("pipekit")
        create_dataset(self._spark, dataset, self.path(dataset))
        return f"{dataset}.{name}"

    def schema_file(self, compact_schema: str) -> str:
        """Write a compact schema as a JSON schema file and return its path."""
        write_text_atomic(
            self._spark,
            self.path("schema.json"),
            schema_as_json(parse_compact_schema(compact_schema)),
        )
        return self.path("schema.json")

    def run_to_end(self, **limits: int) -> StreamRun:
        """Return a streaming run that drains all input and then closes every window."""
        return StreamRun(self._spark, self.path("checkpoint"), Until.DRAINED, limits)
