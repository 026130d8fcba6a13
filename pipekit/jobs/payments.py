"""Currency conversion of stored payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipekit.analytics.payments import PAYMENT_SCHEMA, RATE_SCHEMA, convert_to_targets

TARGET_CURRENCIES = ("CHF", "EUR", "USD")


def convert_payments(
    spark: SparkSession,
    payments: str,
    rates: str,
    rejects: str | None = None,
    targets: Sequence[str] = TARGET_CURRENCIES,
) -> DataFrame:
    """Convert a Parquet table of payments to the target currencies using an exchange rate table.

    :param rejects: a new output directory for payments with an unknown currency. If omitted, the job
        runs in strict mode and fails on the first such payment.
    """
    payments_df = spark.read.schema(PAYMENT_SCHEMA).parquet(payments)
    rates_df = spark.read.schema(RATE_SCHEMA).parquet(rates)
    conversion = convert_to_targets(
        payments_df, rates_df, targets, strict=rejects is None
    )
    if rejects is not None:
        conversion.rejects.write.parquet(rejects)
    return conversion.converted
