"""Read and write message topics backed by Parquet files or Kafka.

A topic's address is a folder of Parquet files, or ``kafka://servers/name`` if Spark's Kafka
connector is on the classpath. A message consists of ``message_id``, ``publish_time``, an optional
``key``, and then its body. On Kafka, a multi-column body is serialized as a JSON object. A job's
checkpoint acts as its subscription by tracking which messages have been consumed.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipekit.functions.columns import as_type
from pipekit.functions.time import from_instant
from pipekit.sources.commits import append_once
from pipekit.sources.storage import is_file

MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp_ntz, payload binary"
KEYED_MESSAGE_SCHEMA = (
    "message_id bigint, publish_time timestamp_ntz, key binary, value binary"
)

_KAFKA_ADDRESS = re.compile(r"kafka://(?P<servers>[^/]+)/(?P<name>[^/]+)")
# Typed topics store the publish time as ``event_timestamp``.
_ENVELOPE_FIELDS = ("message_id", "publish_time", "event_timestamp", "key")
_OFFSET_BITS = 48
# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def build_topic_address(location: str, name: str) -> str:
    """Return the address of topic ``name`` under a parent folder or ``kafka://servers``."""
    return f"{location.rstrip('/')}/{name}"


def is_kafka(address: str) -> bool:
    """Return whether the address refers to a Kafka topic rather than a folder."""
    return _KAFKA_ADDRESS.fullmatch(address) is not None


def stream_topic(
    spark: SparkSession, address: str, schema: str, limits: Mapping[str, int]
) -> DataFrame:
    """Read a topic as a stream with the given schema, using ``limits`` to cap the micro-batch size."""
    reader = spark.readStream.options(**limits)
    if kafka_match := _KAFKA_ADDRESS.fullmatch(address):
        reader = reader.format("kafka").option(
            "kafka.bootstrap.servers", kafka_match["servers"]
        )
        return from_kafka(
            reader.load(subscribe=kafka_match["name"], startingOffsets="earliest"),
            schema,
        )
    return (
        reader.options(**_NO_FILE_AGE_LIMIT_OPTIONS)
        .schema(schema)
        .parquet(_to_streaming_path(spark, address))
    )


def stream_lines(
    spark: SparkSession, pattern: str, limits: Mapping[str, int]
) -> DataFrame:
    """Stream text files as one row per line, with ``source_file`` and ``line_text`` columns."""
    lines_df = spark.readStream.options(**limits, **_NO_FILE_AGE_LIMIT_OPTIONS).text(
        _to_streaming_path(spark, pattern)
    )
    return lines_df.selectExpr(
        "_metadata.file_path AS source_file", "value AS line_text"
    )


def publish(messages_df: DataFrame, address: str, change_id: str) -> None:
    """Publish a batch of messages: exactly once per ``change_id`` to a folder, at least once to Kafka."""
    if kafka_match := _KAFKA_ADDRESS.fullmatch(address):
        writer = to_kafka(messages_df).write.format("kafka")
        writer.option("kafka.bootstrap.servers", kafka_match["servers"]).save(
            topic=kafka_match["name"]
        )
    else:
        append_once(messages_df, address, change_id)


def from_kafka(records_df: DataFrame, schema: str) -> DataFrame:
    """Deserialize Kafka records into messages, deriving ``message_id`` from the partition and offset."""
    message_schema = as_type(schema)
    value = F.col("value")
    body_schema = _get_body_schema(message_schema)
    columns = {
        "message_id": F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
        + F.col("offset"),
        "publish_time": from_instant("timestamp"),
        "event_timestamp": from_instant("timestamp"),
        "key": F.col("key"),
    }
    for name in body_schema.names:
        columns[name] = (
            value
            if len(body_schema) == 1
            else F.from_json(value.cast("string"), body_schema)[name]
        )
    return records_df.select(
        *(columns[f.name].cast(f.dataType).alias(f.name) for f in message_schema)
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Serialize messages as Kafka records. The broker assigns a new ID and timestamp."""
    key = F.col("key") if "key" in messages_df.columns else F.lit(None)
    body_columns = _get_body_schema(messages_df.schema).names
    value = (
        F.col(body_columns[0])
        if len(body_columns) == 1
        else F.to_json(F.struct(*body_columns))
    )
    return messages_df.select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def _get_body_schema(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name not in _ENVELOPE_FIELDS])


def _to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark only streams from folders and glob patterns."""
    if not is_file(spark, path):
        return path
    folder, separator, filename = path.rpartition("/")
    return f"{folder}{separator}{{{filename}}}"
