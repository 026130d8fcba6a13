"""Fare analytics. A fare is the meter reading at drop-off, in US dollars."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.analytics.maps import build_trips
from pipekit.analytics.rides import DROPOFF, has_status
from pipekit.functions.geo import great_circle_km
from pipekit.functions.numbers import is_finite
from pipekit.functions.time import HOUR, window_start
from pipekit.operators.joins import lookup_join
from pipekit.operators.learning import fit_linear
from pipekit.operators.ranking import top_n
from pipekit.operators.routing import in_training_set, union_labelled
from pipekit.sources.storage import materialize

FARE_CURRENCY = "USD"
# Fare multiplier by passenger count.
DISCOUNTS = {1: 1.0, 2: 0.95, 3: 0.9, 4: 0.8, 5: 0.7, 6: 0.6, 7: 0.5}


def convert_to_currencies(
    amount_col: str, rates: Sequence[tuple[str, float]]
) -> list[Column]:
    """Return a converted ``<amount_col>_<currency>`` column for each ``(currency, rate)`` pair."""
    duplicates = [
        name for name, n in Counter(name.upper() for name, _ in rates).items() if n > 1
    ]
    if duplicates:
        raise ValueError(f"The rate list names {', '.join(duplicates)} more than once")
    return [
        (F.col(amount_col) * rate).alias(f"{amount_col}_{currency.lower()}")
        for currency, rate in rates
    ]


def split_fare(point: dict, status: str, max_passengers: int) -> Iterator[tuple]:
    """Yield one row per passenger: ``message_id``, passenger number and an equal share of the meter reading."""
    n_passengers = point["passenger_count"] or 0
    fare = point["meter_reading"]
    if point["ride_status"] == status and n_passengers <= max_passengers:
        for passenger_no in range(1, n_passengers + 1):
            yield point["message_id"], passenger_no, (
                None if fare is None else fare / n_passengers
            )


def rank_fares(points: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` largest and ``n`` smallest fares, breaking ties by lowest message id."""
    fare = F.col("meter_reading")
    valid_dropoffs = points.filter(
        has_status(DROPOFF) & fare.isNotNull() & ~F.isnan(fare)
    )
    fares = valid_dropoffs.select("message_id", "ride_id", fare).distinct()
    sort_orders = {"largest": fare.desc(), "smallest": fare.asc()}
    rankings = {
        label: top_n(fares, [], [order, "message_id"], n)
        for label, order in sort_orders.items()
    }
    return union_labelled(rankings, "side").select("side", "place", *fares.columns)


def hourly_revenue(points: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute hourly revenue before and after discounts, in every currency with an exchange rate from USD.

    Revenue is aggregated in USD first, so the rate join processes one row per hour instead of one per ride.
    """
    discounts = F.map_from_arrays(
        F.lit(list(DISCOUNTS)).cast("array<bigint>"), F.lit(list(DISCOUNTS.values()))
    )
    fare = F.col("meter_reading")
    passengers = F.col("passenger_count")
    valid_dropoffs = points.filter(
        has_status(DROPOFF) & fare.isNotNull() & passengers.isin(*DISCOUNTS)
    )
    rides = valid_dropoffs.select(
        "message_id", "event_timestamp", fare, passengers
    ).distinct()
    hourly_totals = rides.groupBy(
        window_start("event_timestamp", HOUR).alias("hour_start")
    ).agg(
        F.max(F.lit(FARE_CURRENCY)).alias("currency"),
        F.count("*").alias("n_rides"),
        F.sum(fare).alias("gross"),
        F.sum(fare * discounts[passengers]).alias("net"),
    )
    usd_rates = rates.filter(F.col("currency") == FARE_CURRENCY)
    converted = ((F.col(name) * F.col("rate")).alias(name) for name in ("gross", "net"))
    return lookup_join(hourly_totals, usd_rates, ["currency"]).select(
        "hour_start", "to_currency", "n_rides", *converted
    )


def predict_fares(
    points: DataFrame, train_fraction: float = 0.9, seed: int = 0
) -> DataFrame:
    """Fit a fare model on a random training split of the paid trips, then score all paid trips.

    The model is linear because meters charge a base price plus time and distance. Features include
    great-circle, north-south and east-west distances so the model can account for the street layout.
    """
    from_lat, from_lon, to_lat, to_lon = map(
        F.col, ["from_lat", "from_lon", "to_lat", "to_lon"]
    )
    features = {
        "seconds": F.col("seconds"),
        "direct_km": great_circle_km(from_lat, from_lon, to_lat, to_lon),
        "north_km": great_circle_km(from_lat, from_lon, to_lat, from_lon),
        "east_km": great_circle_km(from_lat, from_lon, from_lat, to_lon),
    }
    subset = F.when(
        in_training_set(["ride_id"], train_fraction, seed), "train"
    ).otherwise("test")
    paid_trips = (
        build_trips(points)
        .filter(is_finite("fare") & (F.col("fare") > 0))
        .withColumns(features)
    )
    examples = materialize(
        paid_trips.select("ride_id", "fare", subset.alias("subset"), *features)
    )
    prediction = fit_linear(
        examples.filter(F.col("subset") == "train"), list(features), "fare"
    )
    return examples.select(
        "ride_id", "fare", "subset", prediction.alias("predicted_fare")
    )
