import pytest

from pipekit.analytics.payments import (
    TICK_SCHEMA,
    convert_at_window_rate,
    convert_to_targets,
)
from tests.support import assert_rows

RATE_SCHEMA = "currency string, to_currency string, rate double"
RATES = [("USD", "EUR", 0.5), ("USD", "USD", 1.0), ("GBP", "JPY", 200.0)]


@pytest.fixture
def payments(frame):
    amounts = [("USD", -4.0), ("USD", None), ("GBP", 1.0), ("usd", 1.0), (None, 1.0)]
    return frame("currency string, amount double", amounts)


def test_lenient_conversion_routes_unknown_currencies_to_rejects(frame, payments):
    converted_df, rejected_df = convert_to_targets(
        payments, frame(RATE_SCHEMA, RATES), ["EUR", "USD"], strict=False
    )
    assert_rows(
        converted_df,
        [
            ("USD", -4.0, -2.0, -4.0),
            ("USD", None, None, None),
            ("GBP", 1.0, None, None),
        ],
    )
    assert_rows(rejected_df, [("usd", 1.0), (None, 1.0)])


def test_strict_conversion_raises_even_if_amount_columns_are_pruned(frame, payments):
    with pytest.raises(Exception, match="Unknown currency"):
        convert_to_targets(
            payments, frame(RATE_SCHEMA, RATES), ["EUR"]
        ).converted.count()


def test_duplicate_currency_pair_raises(frame, payments):
    with pytest.raises(ValueError, match="more than once"):
        convert_to_targets(payments, frame(RATE_SCHEMA, RATES + RATES[-1:]), ["EUR"])


@pytest.mark.parametrize(
    ("second", "expected"),
    [
        (0, ("ok", 5.0)),
        (99, ("ok", 5.0)),
        (100, ("no_rate", None)),
        (200, ("ambiguous", None)),
        (None, ("no_rate", None)),
    ],
)
def test_window_requires_exactly_one_rate(frame, second, expected):
    payment_df = frame("amount double, epoch_seconds bigint", [(10.0, second)])
    ticks_df = frame(TICK_SCHEMA, [(49, 0.5), (100, None), (200, 0.7), (200, 0.7)])
    assert convert_at_window_rate(payment_df, ticks_df, strict=False).select(
        "status", "converted"
    ).collect() == [expected]
    if expected[0] == "ok":
        assert convert_at_window_rate(payment_df, ticks_df).count() == 1
    else:
        with pytest.raises(Exception, match="Expected one rate"):
            convert_at_window_rate(payment_df, ticks_df).count()
