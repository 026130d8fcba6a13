"""Currency conversion for payments, using a static lookup table or a time-varying exchange rate.

Currency codes must match exactly, amounts are not rounded, and rates are never inverted. Only
``BestRateConverter`` computes cross rates.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipekit.operators.joins import lookup_join
from pipekit.operators.side_inputs import require_unique_keys, window_lookup
from pipekit.operators.user_code import RowStep
from pipekit.operators.validation import require

PAYMENT_SCHEMA = (
    "payment_id bigint, currency string, amount double, epoch_seconds bigint"
)
RATE_SCHEMA = "currency string, to_currency string, rate double"
TICK_SCHEMA = "epoch_seconds bigint, rate double"
PAYMENT_WINDOW_SECONDS = 50
RATE_WINDOW_SECONDS = 100


class ConversionResult(NamedTuple):
    """Converted payments, plus the unmodified payments rejected for an unknown currency."""

    converted: DataFrame
    rejects: DataFrame


class BestRateConverter(RowStep):
    """Convert each payment to ``target`` at the highest rate, directly or via one intermediate currency.

    ``rates`` is keyed by currency pair; only finite, positive rates are used. Ties prefer the direct route,
    then the intermediate currency that sorts first. Results are null if no route exists.
    """

    SCHEMA = "payment_id bigint, via_currency string, rate double, converted double"

    def setup(self) -> None:
        self._routes: dict[str | None, tuple[str | None, float | None]] = {}

    def process(
        self, row: dict, rates: Mapping[tuple[str, str], float], target: str
    ) -> Iterator[tuple]:
        self._routes = self._routes or self._best_routes(rates, target)
        via, rate = self._routes.get(row["currency"], self._routes[None])
        yield row["payment_id"], via, rate, (
            None if rate is None or row["amount"] is None else row["amount"] * rate
        )

    @staticmethod
    def _best_routes(rates: Mapping[tuple[str, str], float], target: str) -> dict:
        valid_rates = {
            pair: rate
            for pair, rate in rates.items()
            if None not in (*pair, rate) and 0 < rate < math.inf
        }
        routes = {
            currency: (None, rate)
            for (currency, to_currency), rate in valid_rates.items()
            if to_currency == target
        }
        for (currency, via), rate in sorted(valid_rates.items()):
            if len({currency, via, target}) == 3 and (via, target) in valid_rates:
                cross_rate = rate * valid_rates[via, target]
                if currency not in routes or cross_rate > routes[currency][1]:
                    routes[currency] = via, cross_rate
        return routes | {None: (None, None)}


def convert_to_targets(
    payments: DataFrame, rates: DataFrame, targets: Sequence[str], strict: bool = True
) -> ConversionResult:
    """Add an ``amount_<target>`` column per target currency, null where the rate is missing.

    A currency is unknown if it is not a source currency in ``rates``. With ``strict``, an unknown
    currency fails the job.
    """
    require_unique_keys(rates, "currency", "to_currency")
    target_filters = {
        f"amount_{target.lower()}": F.col("to_currency") == target for target in targets
    }
    rate_lookup = rates.groupBy("currency").agg(
        F.struct(
            *(
                F.max(F.when(is_target, F.col("rate"))).alias(name)
                for name, is_target in target_filters.items()
            )
        ).alias("_rates")
    )
    joined = lookup_join(payments, rate_lookup, ["currency"], "left")
    is_known = F.isnotnull("_rates")
    if strict:
        matched = require(
            joined, is_known, F.format_string("Unknown currency '%s'", "currency")
        )
    else:
        matched = joined.filter(is_known)
    converted = matched.withColumns(
        {name: F.col("amount") * F.col("_rates")[name] for name in target_filters}
    )
    return ConversionResult(
        converted.drop("_rates"), joined.filter(~is_known).drop("_rates")
    )


def convert_to_all(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each payment to every rate from its currency and add the ``converted`` amount."""
    return lookup_join(payments, rates, ["currency"]).withColumn(
        "converted", F.col("amount") * F.col("rate")
    )


def convert_at_window_rate(
    payments: DataFrame,
    ticks: DataFrame,
    payment_window_seconds: int = PAYMENT_WINDOW_SECONDS,
    rate_window_seconds: int = RATE_WINDOW_SECONDS,
    strict: bool = True,
) -> DataFrame:
    """Add the ``rate`` of the window that covers each payment, and the ``converted`` amount.

    ``status`` is ``ok`` if that window has exactly one tick, otherwise ``no_rate`` or ``ambiguous``.
    With ``strict``, a missing or ambiguous rate fails the job.
    """
    valid_ticks = ticks.filter(F.isnotnull("rate"))
    joined = window_lookup(
        payments,
        valid_ticks,
        "rate",
        "epoch_seconds",
        payment_window_seconds,
        rate_window_seconds,
        strict,
    )
    n_ticks = F.col("n_values")
    status = (
        F.when(n_ticks == 1, "ok").when(n_ticks == 0, "no_rate").otherwise("ambiguous")
    )
    return joined.withColumns(
        {"status": status, "converted": F.col("amount") * F.col("rate")}
    ).drop("n_values")
