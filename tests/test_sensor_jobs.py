"""All readings in this file, and the damaged lines among them, are made up for the tests."""

import math
import re
from datetime import UTC, datetime, timedelta

import pytest

from pipekit.analytics.sensors import MESSAGE_SCHEMA, READING_FIELDS, parse_lines
from pipekit.jobs import sensors
from pipekit.sources.schemas import parse_compact_schema
from pipekit.sources.tables import create_table
from pipekit.streaming.run import StreamRun, Until
from tests.support import assert_rows, at

ARCHIVE_SCHEMA = f"{MESSAGE_SCHEMA}, arrival_time timestamp_ntz"
LINES = [
    f"t,plant,press,bar,{value}"
    for value in ("10", "30,extra", " 9.99 ", "-0.0", "-1E-7", "ERR")
]
LINES += ["t,,press,bar,NaN", 't,"a,b",press,bar,5', "t,plant,press,bar", None]


@pytest.fixture
def topic(feed):
    topic = feed(MESSAGE_SCHEMA)
    topic.publish(*((message_id, at(1), line) for message_id, line in enumerate(LINES)))
    return topic


def is_recent(text):
    iso_format_match = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", text)
    return iso_format_match and abs(
        datetime.now(UTC) - datetime.fromisoformat(text)
    ) < timedelta(minutes=10)


def test_monitoring_requires_existing_table(spark, topic, run_job, table, path):
    with pytest.raises(ValueError, match="does not exist"):
        run_job(sensors.monitor_sensors, topic.address, path("errors"), table)
    assert not spark.catalog.tableExists(table)


def test_monitoring_resumes_after_restart(spark, topic, run_job, table, path, stored):
    create_table(
        spark,
        table,
        parse_compact_schema("factory_code:STRING,mean:FLOAT,timestamp:STRING"),
    )
    job_args = topic.address, path("errors"), table, path("findings")
    assert run_job(sensors.monitor_sensors, *job_args).counters["bad-counter"] == 3
    topic.publish((20, at(9.999), "t,plant,m,bar,50"), (21, at(10), "t,plant,m,bar,70"))
    run_job(sensors.monitor_sensors, *job_args, until=Until.DRAINED)

    assert_rows(
        spark.table(table).drop("timestamp"),
        [("plant", 30.0), ("plant", 70.0), ("", math.nan)],
    )
    timestamps, readings = zip(
        *(row.csv_line.split(",", 1) for row in stored("errors").collect())
    )
    assert sorted(readings) == [
        f"plant,press,bar,{value}" for value in ("-0.0", "-1.0E-7", "9.99")
    ]
    assert all(
        map(
            is_recent,
            [*timestamps, *(row.timestamp for row in spark.table(table).collect())],
        )
    )
    warning = "Received negative pressure value (-1.0E-7) from factory plant"
    assert_rows(stored("findings/alerts"), [(4, "plant", -1e-7, warning)])
    assert_rows(
        stored("findings/rejected").select("csv_line"), zip([LINES[5], *LINES[7:]])
    )


def test_metrics_track_decreasing_backlog(spark, topic, run_job, table, path):
    topic.publish((20, at(2), "t,a,m,bar,1"), (21, at(3), "t,a,m,bar,60"))
    topic.publish((22, at(4), "t,a,m,bar,60"))
    create_table(spark, table, parse_compact_schema(sensors.MEANS_SCHEMA))
    job_args = topic.address, path("errors"), table
    run_job(
        sensors.monitor_sensors,
        *job_args,
        metrics_table=f"{table}_metrics",
        limits={"maxFilesPerTrigger": 1},
    )
    topic.publish((23, at(5), "t,a,m,bar,2"))
    run_job(sensors.monitor_sensors, *job_args, metrics_table=f"{table}_metrics")

    metrics_df = spark.table(f"{table}_metrics")
    history_df = metrics_df.select(
        "batch_id",
        "n_messages",
        "backlog_messages",
        "counter_increase",
        "counter_total",
    )
    assert_rows(
        history_df,
        [(0, 10, 3, 3, 3), (1, 2, 1, 1, 4), (2, 1, 0, 0, 4), (3, 1, 0, 1, 5)],
    )
    assert all(
        row.freshness_seconds > 0 and row.processed_per_second > 0
        for row in metrics_df.collect()
    )


def test_freshness_is_latest_message_age_relative_to_clock_column(
    spark, feed, run_job, table, path
):
    topic = feed(ARCHIVE_SCHEMA)
    topic.publish((1, at(0), LINES[0], at(47)), (2, at(4), LINES[0], at(5)))
    create_table(spark, table, parse_compact_schema(sensors.MEANS_SCHEMA))
    options = {"metrics_table": f"{table}_metrics", "clock_column": "arrival_time"}
    run_job(sensors.monitor_sensors, topic.address, path("errors"), table, **options)
    metrics_df = spark.table(f"{table}_metrics").select(
        "measured_at", "freshness_seconds", "input_per_second"
    )
    assert_rows(metrics_df, [(at(47), 43.0, 0.5)])


def test_repair_upserts_only_rows_with_new_late_readings(spark, feed, path, tmp_path):
    archive = feed(ARCHIVE_SCHEMA)

    def make_row(factory, value, arrival_second):
        return 1, at(9), f"t,{factory},m,bar,{value}", at(arrival_second)

    def repair_and_read():
        sensors.repair_means(spark, archive.address, path("means"))
        return sensors.read_repaired_means(spark, path("means")).drop("window_start")

    archive.publish(
        make_row("a", 10, 19.999),
        make_row("a", 30, 20),
        make_row("b", 50, 9),
        make_row("c", "NaN", 99),
    )
    archive.publish(make_row("b", 9, 99))
    sensors.store_on_time_means(spark, archive.address, path("means"))
    other_rows = [("b", 1, 50.0, 50.0, "kept"), ("c", 1, math.nan, None, "inserted")]
    for _ in range(2):
        assert_rows(repair_and_read(), [("a", 2, 20.0, 10.0, "updated"), *other_rows])
    archive.publish(make_row("a", 80, 5_000))
    assert_rows(repair_and_read(), [("a", 3, 40.0, 10.0, "updated"), *other_rows])
    assert len(list(tmp_path.glob("means/0*"))) == 3


def test_parse_lines_keeps_source_timestamp_only_when_requested(frame):
    messages_df = frame(MESSAGE_SCHEMA, [(1, at(0), LINES[0])])
    assert is_recent(parse_lines(messages_df).first().source_time)
    assert parse_lines(messages_df, own_time=True).first().source_time == "t"


def test_counters_accumulate_across_batches(topic, run_job, path, stored):
    topic.publish((20, at(2), "t,a,m,bar,-Infinity"))
    run = run_job(
        sensors.sort_readings,
        topic.address,
        path("out"),
        limits={"maxFilesPerTrigger": 1},
    )
    expected = {"message": 11, "rejected": 4, "good": 3, "bad": 4, "negative": 2}
    assert run.counters == {
        f"{name}-counter": total for name, total in expected.items()
    }
    assert_rows(
        stored("out").groupBy("route").count(),
        [("rejected", 4), ("good", 3), ("bad", 4)],
    )


def test_archive_output_is_partitioned_by_route(spark, topic, path, stored):
    sensors.sort_archive(spark, topic.address, path("out"))
    rejected_df = stored("out/route=rejected").select("csv_line", *READING_FIELDS)
    assert_rows(
        rejected_df, [(line, None, None, None, None) for line in [LINES[5], *LINES[7:]]]
    )
    with pytest.raises(Exception, match="Not a sensor reading: t,plant,press,bar,ERR"):
        sensors.sort_archive(spark, topic.address, path("strict"), strict=True)


def test_redeliveries_are_deduplicated_across_restarts(feed, run_job, path, stored):
    topic = feed(MESSAGE_SCHEMA)
    messages = [(1, at(0), "x"), (2, at(10**7), "x"), (3, at(-(10**10)), None)]
    for batch in (messages[:2] * 2, messages[:1], messages):
        topic.publish(*batch)
        run_job(sensors.drop_redeliveries, topic.address, path("out"))
    assert_rows(stored("out"), messages)


def test_live_and_bulk_generators_produce_same_readings(spark, path, stored):
    with StreamRun(spark, path("checkpoint"), interval_seconds=1) as run:
        sensors.publish_readings_live(run, path("live"), per_second=50, seed=3)
        run.on_progress(lambda name, progress: progress.numInputRows and run.stop())
    n_readings = stored("live").count()
    sensors.publish_readings_in_bulk(
        spark, path("bulk"), per_second=50, n_readings=n_readings, seed=3
    )

    live_df, bulk_df = (
        parse_lines(stored(name)).select("message_id", *READING_FIELDS)
        for name in ("live", "bulk")
    )
    assert n_readings >= 50
    assert_rows(live_df, bulk_df)
    first, second = stored("bulk").orderBy("message_id").take(2)
    assert second.publish_time - first.publish_time == timedelta(milliseconds=20)
    assert is_recent(first.csv_line.split(",")[0])
