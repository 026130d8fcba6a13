"""All rides in this file, and the damaged messages among them, are made up for the tests."""

import json

import pytest

from pipekit.analytics.payments import TICK_SCHEMA
from pipekit.analytics.rides import POINT_SCHEMA
from pipekit.jobs import rides
from pipekit.jobs.sql import run_statement
from pipekit.sources.topics import KEYED_MESSAGE_SCHEMA, MESSAGE_SCHEMA
from pipekit.streaming.counters import LATE_ROWS_COUNTER
from pipekit.streaming.run import Until
from tests.support import START_EPOCH_SECONDS, START_EPOCH_SECONDS, assert_rows, at


def make_point(message_id, second, fare=None, status="dropoff", **fields):
    return dict(
        message_id=message_id,
        event_timestamp=at(second),
        meter_reading=fare,
        ride_status=status,
        **fields,
    )


def make_message(message_id, second, **fields):
    return message_id, at(second), json.dumps(fields).encode()


def test_revenue_job_resumes_without_data_loss_or_duplicates(
    spark, feed, run_job, table
):
    topic = feed(POINT_SCHEMA)
    topic.publish(
        make_point(1, 0, 10.0),
        make_point(1, 0, 10.0),
        make_point(2, 1, 99.0, "DROPOFF"),
        make_point(3, 200),
    )
    run_job(rides.store_ride_revenue, topic.address, table)
    assert_rows(spark.table(table), [(at(0), 20.0, 2)])
    assert spark.sql(f"SELECT ride_id FROM {rides.POINTS_VIEW}").isStreaming

    topic.publish(make_point(4, 60, -1.5), make_point(5, 239))
    run_job(rides.store_ride_revenue, topic.address, table, until=Until.DRAINED)
    assert_rows(
        spark.table(table), [(at(0), 20.0, 2), (at(60), -1.5, 1), (at(180), None, 2)]
    )


def test_late_points_for_closed_window_are_dropped(feed, run_job, path, stored):
    topic = feed(POINT_SCHEMA)
    topic.publish(make_point(1, 0), make_point(2, 180))
    run_job(rides.count_points_per_window, topic.address, path("out"))
    topic.publish(*[make_point(3, 59)] * 50, make_point(4, 60))
    run = run_job(
        rides.count_points_per_window, topic.address, path("out"), until=Until.DRAINED
    )
    assert_rows(
        stored("out").drop("window_end"), [(at(0), 1), (at(60), 1), (at(180), 1)]
    )
    assert run.counters[LATE_ROWS_COUNTER] == 50


def test_discounts_are_seeded_once_and_read_from_table(
    spark, feed, run_job, table, path, stored
):
    topic = feed(POINT_SCHEMA)
    topic.publish(
        *(make_point(1, 0, 10.0, passenger_count=n) for n in (None, 0, 2, 7, 8))
    )
    run_job(rides.price_discounted_rides, topic.address, table, path("out"))
    spark.sql(f"INSERT INTO {table} VALUES (8, 0.25)")
    topic.publish(
        make_point(2, 1, 10.0, passenger_count=8), make_point(3, 1, passenger_count=1)
    )
    run_job(rides.price_discounted_rides, topic.address, table, path("out"))
    assert spark.table(table).count() == 8
    prices_df = stored("out").select("passenger_count", "meter_after_discount")
    assert_rows(prices_df, [(2, 9.5), (7, 5.0), (8, 2.5), (1, None)])


def test_sql_statement_advances_watermark_on_filtered_out_rows(
    spark, feed, run_job, table
):
    topic = feed(POINT_SCHEMA)
    statement = """
        SELECT window.end, max(meter_reading) AS highest FROM ride_stream WHERE ride_status = 'dropoff'
        GROUP BY window(event_timestamp, '1 hour')
    """
    topic.publish(
        make_point(1, 0, 5.0),
        make_point(2, 3_600, 7.0),
        make_point(3, 3_720, 99.0, "enroute"),
    )
    run_job(run_statement, statement, topic.address, table)
    assert_rows(spark.table(table), [(at(3_600), 5.0)])

    topic.publish(make_point(4, 3_599, 6.0), make_point(5, 3_601, 8.0))
    run = run_job(run_statement, statement, topic.address, table, until=Until.DRAINED)
    assert_rows(spark.table(table), [(at(3_600), 5.0), (at(7_200), 8.0)])
    assert run.counters == {"message-counter": 5, LATE_ROWS_COUNTER: 1}


def test_sql_statement_without_allowed_delay_keeps_pre_epoch_timestamps(
    spark, feed, run_job, table
):
    topic = feed(POINT_SCHEMA)
    before_1970 = -START_EPOCH_SECONDS - 60
    statement = "SELECT window.start, count(*) AS n FROM ride_stream GROUP BY window(event_timestamp, '1 minute')"
    for until in (Until.CAUGHT_UP, Until.DRAINED):
        topic.publish(make_point(1, 0), make_point(2, before_1970))
        run_job(
            run_statement,
            statement,
            topic.address,
            table,
            allowed_delay=None,
            until=until,
        )
    run_job(
        run_statement,
        statement,
        topic.address,
        table,
        allowed_delay=None,
        until=Until.DRAINED,
    )
    assert_rows(spark.table(table), [(at(before_1970), 2), (at(0), 2)])


def test_stateless_sql_statement_without_allowed_delay_writes_immediately(
    spark, feed, run_job, table
):
    topic = feed(POINT_SCHEMA)
    topic.publish(make_point(1, 5))
    run_job(
        run_statement,
        "SELECT event_timestamp FROM ride_stream",
        topic.address,
        table,
        allowed_delay=None,
    )
    assert_rows(spark.table(table), [(at(5),)])


def test_buffered_fare_joins_exchange_rates_after_restart(feed, run_job, path, stored):
    points = feed(POINT_SCHEMA)
    ticks = feed(TICK_SCHEMA, "ticks")
    points.publish(make_point(1, 99.999, 10.0), make_point(2, 100, 10.0))
    ticks.publish((START_EPOCH_SECONDS, None))
    run_job(
        rides.convert_fares_at_window_rate, points.address, ticks.address, path("out")
    )
    assert stored("out").collect() == []

    ticks.publish(
        (START_EPOCH_SECONDS + 99, 0.5),
        (START_EPOCH_SECONDS + 99, 0.5),
        (START_EPOCH_SECONDS + 200, 0.7),
    )
    run_job(
        rides.convert_fares_at_window_rate, points.address, ticks.address, path("out")
    )
    assert_rows(stored("out"), [(1, at(0), 10.0, 0.5, 5.0)] * 2)


def test_older_message_does_not_overwrite_ride_state(spark, feed, run_job, path):
    topic = feed(POINT_SCHEMA)
    batches = [
        [make_point(5, 9, 1.0, ride_id="a")],
        [make_point(6, 9, ride_id="a")],
        [make_point(7, 1, 3.0, ride_id="a"), make_point(8, 1)],
    ]
    for batch in batches:
        topic.publish(*batch)
        run_job(rides.keep_ride_states, topic.address, path("states"))
    assert_rows(
        rides.ride_state_table(spark, path("states")).read(),
        [("a", 6, at(9), "dropoff", None, None, None)],
    )


def test_every_payload_is_parsed_or_dead_lettered_unchanged(
    spark, feed, run_job, table, path, stored
):
    topic = feed(MESSAGE_SCHEMA)
    malformed_payloads = [None, b"", b'{"ride_id":"\xff"}', b'{"latitude":"n/a"}']
    for payloads in (malformed_payloads, [b'{"timestamp":"soon","extra":[1]}']):
        topic.publish(*((1, at(0), payload) for payload in payloads))
        run_job(rides.store_ride_records, topic.address, table, path("dead"))
    assert_rows(
        spark.table(table).select("message_id", "ride_id", "point_time"),
        [(1, None, "soon")],
    )
    assert_rows(stored("dead").select("payload"), zip(malformed_payloads))


def test_fare_conversion_adds_one_column_per_currency(feed, run_job, path, stored):
    topic = feed(MESSAGE_SCHEMA)
    dropoff = make_message(1, 0, ride_status="dropoff", meter_reading=4)
    topic.publish(dropoff, make_message(2, 0, ride_status="pickup"), (3, at(0), b"{"))
    job_args = topic.address, path("out"), path("dead")
    with pytest.raises(ValueError, match="GBP more than once"):
        run_job(rides.convert_fares_to_currencies, *job_args, [("GBP", 1), ("gbp", 2)])
    run_job(rides.convert_fares_to_currencies, *job_args, [("GBP", 0.5)])
    [fare] = stored("out").collect()
    assert fare.asDict() == {
        "ride_id": None,
        "meter_reading": 4,
        "meter_reading_gbp": 2,
    }
    assert stored("dead").count() == 1


def test_buffered_pickup_pairs_with_dropoff_after_restart(feed, run_job, path, stored):
    topic = feed(MESSAGE_SCHEMA)
    job_args = topic.address, path("pairs"), path("leftovers"), path("dead")

    def make_event(message_id, second, ride_id, status):
        return make_message(
            message_id,
            second,
            ride_id=ride_id,
            ride_status=status,
            timestamp=f"t{message_id}",
        )

    topic.publish(
        make_event(1, 0, "a", "pickup"),
        make_event(2, 0, "lost", "pickup"),
        make_event(3, 1, "b", "pickup"),
    )
    topic.publish(
        make_event(4, 2, "b", "pickup"),
        make_event(5, 3, "a", "enroute"),
        (6, at(3), b"{"),
    )
    run_job(rides.pair_rides, *job_args)
    assert_rows(stored("pairs"), [("b", "t4", None)])

    topic.publish(
        make_event(7, 3_599, "a", "dropoff"), make_event(8, 4_000, None, "pickup")
    )
    run_job(rides.pair_rides, *job_args)
    assert_rows(stored("pairs"), [("b", "t4", None), ("a", "t1", "t7")])
    assert_rows(stored("leftovers").select("ride_id", "message_id"), [("lost", 2)])
    assert_rows(stored("dead").select("payload"), [(b"{",)])


def test_relay_preserves_payload_bytes(feed, run_job, path, stored):
    topic = feed(MESSAGE_SCHEMA)
    payloads = [b"{'latitude': 999, 'passenger_count': 2}", b"\xff", None]
    for payload in payloads:
        topic.publish((1, at(0), payload))
        run_job(
            rides.relay_rides,
            topic.address,
            path("topics"),
            "rides",
            path("out"),
            path("dead"),
        )
    assert_rows(
        stored("topics/rides").select("key", "value"),
        [(b"", payload) for payload in payloads],
    )
    assert_rows(stored("out"), [(999.0, None, 2)])
    assert_rows(
        stored("dead").select("topic", "value"), [("rides", b"\xff"), ("rides", None)]
    )


def test_report_positions_reads_only_listed_topics(feed, run_job, path, stored):
    for i, topic_name in enumerate(["north", "south", "other"]):
        feed(KEYED_MESSAGE_SCHEMA, f"topics/{topic_name}").publish(
            (1, at(0), b"", b'{"passenger_count": %d}' % i)
        )
    run_job(
        rides.report_positions,
        path("topics"),
        ["north", "south"],
        path("out"),
        path("dead"),
    )
    assert_rows(stored("out").select("passenger_count"), [(0,), (1,)])
