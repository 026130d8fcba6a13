from dataclasses import replace
from datetime import UTC
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pipekit.sources import commits, topics
from pipekit.sources.storage import get_shared_folder, list_visible_names
from pipekit.sources.tables import TableAppender, create_dataset, load_table
from pipekit.sources.upserts import MAX_PARTS, UpsertTable
from tests.support import assert_rows, at


def test_load_table_creates_table_then_appends(spark, frame, table):
    load_table(
        frame("extra int, n int, name string", [(0, 1, None)]),
        table,
        "name:STRING,n:FLOAT",
    )
    load_table(frame("name string, n bigint", [("a", 2)]), table, "n:FLOAT,name:STRING")
    assert_rows(spark.table(table), [(None, 1.0), ("a", 2.0)])


def test_load_table_matches_camel_case_and_rejects_null_required_field(
    spark, frame, table
):
    load_table(
        frame("factory_code string", [("a",)]), table, "factoryCode:STRING:REQUIRED"
    )
    with pytest.raises(Exception, match="Required field 'factoryCode' is missing"):
        load_table(
            frame("factory_code string", [("b",), (None,)]),
            table,
            "factoryCode:STRING:REQUIRED",
        )
    assert [row.asDict() for row in spark.table(table).collect()] == [
        {"factoryCode": "a"}
    ]


def test_table_missing_from_catalog_keeps_existing_rows(spark, table, path):
    dataset, table_name = table.split(".")
    create_dataset(spark, dataset, path("it's 100% here"))
    spark.range(1).write.parquet(path(f"it's 100% here/{table_name}"))
    load_table(spark.range(1, 2), table, "id:INTEGER")
    TableAppender(spark, table).append(spark.range(2, 3), "batch")
    assert_rows(spark.table(table), spark.range(3))


def test_unknown_type_fails_before_creating_database(spark, table):
    with pytest.raises(ValueError, match="unknown type"):
        load_table(spark.range(1), table, "id:LONG")
    assert not spark.catalog.databaseExists(table.split(".")[0])


@pytest.mark.parametrize(
    "layout", ["USING parquet", "USING orc", "USING parquet PARTITIONED BY (day)"]
)
def test_append_keeps_existing_rows_and_skips_duplicate_change_ids(
    spark, frame, table, layout
):
    spark.sql(f"CREATE DATABASE {table.split('.')[0]}")
    spark.sql(f"CREATE TABLE {table} (n bigint, day string) {layout}")
    spark.sql(f"INSERT INTO {table} VALUES (1, 'old')")
    df = frame("day string, n int", [("old", 2), ("a/b's", 3), (None, 4)])
    for change_id in ("first", "first", "second"):
        TableAppender(spark, table).append(df, change_id)
    assert_rows(
        spark.table(table), [(1, "old"), *[(2, "old"), (3, "a/b's"), (4, None)] * 2]
    )


def test_retry_completes_interrupted_append(spark, path, stored, monkeypatch):
    df = spark.range(0, 40, 1, 4)
    original_move = commits.move
    move_calls = []

    def move_until_crash(*args):
        move_calls.append(args)
        if len(move_calls) > 3:
            raise OSError("connection lost")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(commits, "move", move_until_crash)
        commits.append_once(df, path("out"), "batch")
    assert 0 < stored("out").count() < 40
    commits.append_once(df.repartition(3), path("out"), "batch")
    assert_rows(stored("out"), df)


def test_writer_deletes_only_its_own_old_versions(spark, path):
    commits.VersionedFolder(spark, path("state")).write(0, spark.range(1).write.parquet)
    versioned_folder = commits.VersionedFolder(spark, path("state"))
    for version in range(5):
        versioned_folder.write(version, spark.range(1).write.parquet)
    assert list(map(int, list_visible_names(spark, path("state")))) == [0, 3, 4]


@pytest.fixture
def totals(spark, path):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    return UpsertTable(spark, path("totals"), "k string, n bigint", sum_by_key)


def make_large_df(spark):
    return spark.range(20_000).select(
        F.md5(F.col("id").cast("string")).alias("k"), F.col("id").alias("n")
    )


def test_upsert_is_idempotent_per_change_id(frame, totals):
    assert totals.read().collect() == []
    for day in [0, 1, 1, 2, 3, 0, 4]:
        totals.upsert(
            frame("k string, n bigint", [(None, 1), (f"key {day}", 2)]), f"day-{day}"
        )
    assert_rows(totals.read(), [(None, 5), *((f"key {n}", 2) for n in range(5))])
    assert totals.superseded()


def test_small_upserts_do_not_rewrite_large_table(spark, frame, totals):
    totals.upsert(make_large_df(spark), "all")
    for i in range(3):
        totals.upsert(frame("k string, n bigint", [("a", 1)]), str(i))
    assert totals.superseded() == []
    assert totals.read().filter("k = 'a'").collect() == [("a", 3)]


def test_many_small_upserts_are_compacted_without_rewriting_base(spark, frame, totals):
    totals.upsert(make_large_df(spark), "all")
    for i in range(MAX_PARTS + 1):
        totals.upsert(frame("k string, n bigint", [("a", 1)]), str(i))
    assert len(list_visible_names(spark, totals.folder)) - len(totals.superseded()) == 3
    assert not any(folder.endswith("all") for folder in totals.superseded())
    assert totals.read().filter("k = 'a'").collect() == [("a", MAX_PARTS + 1)]


def test_cleanup_retains_recent_versions_and_other_writers_data(frame, totals):
    df = frame("k string, n bigint", [("a", 1)])
    replace(totals).upsert(df, "earlier run")
    for i in range(8):
        snapshot_df = totals.read()
        totals.upsert(df, str(i))
        totals.tidy(n_kept_versions=2)
        assert snapshot_df.collect() == [("a", i + 1)]
    assert totals.read().collect() == [("a", 9)]
    assert totals.has_applied("earlier run") and not totals.has_applied("0")


def test_failed_upsert_leaves_table_unchanged(spark, frame, totals):
    totals.upsert(frame("k string, n bigint", [("a", 1)]), "good")
    failing_df = spark.range(2).select(
        F.lit("a").alias("k"), F.raise_error("disk full").cast("bigint").alias("n")
    )
    with pytest.raises(Exception, match="disk full"):
        totals.upsert(failing_df, "bad")
    assert totals.read().collect() == [("a", 1)]
    assert not totals.has_applied("bad")


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_kafka_records_round_trip_through_messages(frame):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = frame(
        schema,
        [
            (b"", b"\xff", partition, 7, at(1).replace(tzinfo=UTC))
            for partition in (0, 1)
        ],
    )
    messages_df = topics.from_kafka(records_df, topics.KEYED_MESSAGE_SCHEMA)
    assert messages_df.collect() == [
        (7, at(1), b"", b"\xff"),
        (2**48 + 7, at(1), b"", b"\xff"),
    ]
    assert topics.to_kafka(messages_df).collect() == [(b"", b"\xff")] * 2
    assert topics.is_kafka(
        topics.build_topic_address("kafka://a:9092,b:9092/", "rides")
    )


def test_typed_messages_round_trip_through_kafka_as_json(frame):
    schema = "event_timestamp timestamp_ntz, ride_id string, meter_reading double"
    messages_df = frame(schema, [(at(1), 'say "hi"', 0.1), (at(1), None, None)])
    records_df = topics.to_kafka(messages_df).withColumn(
        "timestamp", F.lit(at(1).replace(tzinfo=UTC))
    )
    assert_rows(topics.from_kafka(records_df, schema), messages_df)
