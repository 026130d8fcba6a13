from pathlib import Path

import pytest

from pipekit.analytics.payments import PAYMENT_SCHEMA, RATE_SCHEMA
from pipekit.analytics.rides import POINT_SCHEMA
from pipekit.jobs import exports, payments, sketches
from tests.support import assert_rows, at


@pytest.fixture
def source(feed):
    """Return a function that writes rows to a Parquet table and returns its path."""

    def write_table(schema, rows, name="source"):
        table = feed(schema, name)
        table.publish(*rows)
        return table.address

    return write_table


def test_conversion_fails_on_unknown_currency_unless_rejects_path_is_set(
    spark, source, path, stored
):
    payments_path = source(PAYMENT_SCHEMA, [(1, "USD", 4.0), (2, "usd", 1.0)])
    rates_path = source(RATE_SCHEMA, [("USD", "GBP", 0.5)], "rates")
    with pytest.raises(Exception, match="Unknown currency 'usd'"):
        payments.convert_payments(spark, payments_path, rates_path).collect()
    converted_df = payments.convert_payments(
        spark, payments_path, rates_path, path("rejects"), ["GBP"]
    )
    assert_rows(converted_df.select("payment_id", "amount_gbp"), [(1, 2.0)])
    assert_rows(stored("rejects"), [(2, "usd", 1.0, None)])


def test_export_validates_formats_up_front_and_required_fields_on_write(
    spark, source, path
):
    source_path = source("id bigint", [(1,), (None,)])
    with pytest.raises(ValueError, match="Unknown format 'XML'"):
        exports.export_table(
            spark, source_path, "id:INTEGER", path("out"), ["JSON", "XML"]
        )
    assert not Path(path("out")).exists()
    with pytest.raises(Exception, match="Required field 'id' is missing"):
        exports.export_table(
            spark, source_path, "id:INTEGER:REQUIRED", path("out"), ["JSON"]
        )


def test_export_lines_accepts_any_string_column(spark, source, path):
    source_path = source("n int, note string", [(1, "a\nb")])
    [shard] = exports.export_lines(
        spark, source_path, path("notes"), ".txt", "note", header="Notes", template=""
    )
    assert Path(shard).read_text() == "Notes\n\na\nb\n"


def test_sketches_estimate_distinct_rides_for_any_period(spark, source, path):
    ride_events = [(0, "a"), (0, "long"), (1, "long"), (1, "b"), (2, "c")]
    points = [
        {"event_timestamp": at(3_600 * hour), "ride_id": ride_id}
        for hour, ride_id in ride_events
    ]
    hourly_df = sketches.sketch_rides(
        spark, source(POINT_SCHEMA, points), path("hours")
    )
    assert_rows(hourly_df, [(at(0), 2), (at(3_600), 2), (at(7_200), 1)])

    counts = {
        (None, None): 4,
        (None, "2025-06-13T20:00"): 3,
        ("2025-06-13T20:00", None): 1,
        ("2026-01-01", None): 0,
    }
    assert {
        period: sketches.estimate_rides(spark, path("hours"), *period).first()[0]
        for period in counts
    } == counts
