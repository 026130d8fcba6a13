"""Queries on payments and exchange rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.payments import (
    BestRateConverter,
    convert_at_window_rate,
    convert_to_all,
)
from pipekit.jobs.exports import export_table
from pipekit.jobs.payments import convert_payments
from pipekit.operators.routing import split_train_test, union_labelled
from pipekit.operators.side_inputs import SideTable
from pipekit.operators.user_code import generate_rows
from pipekit.plans.tables import Workspace, read_table, table_path
from pipekit.sources.files import FORMATS, read_files
from pipekit.sources.schemas import parse_compact_schema

_EXPORT_FIELDS = (
    "payment_id:INTEGER:REQUIRED,currency:STRING,amount:FLOAT,epoch_seconds:INTEGER"
)


def convert_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to CHF, EUR and USD. Payments in unknown currencies go to the rejects output."""
    payments_path = table_path(data_dir, "payments")
    rates_path = table_path(data_dir, "exchange_rates")
    converted_df = convert_payments(
        spark, payments_path, rates_path, Workspace(spark, "conversion").path("rejects")
    )
    return converted_df.select(
        "payment_id",
        F.col("currency").alias("original"),
        "amount_chf",
        "amount_eur",
        "amount_usd",
    )


CONVERT_CURRENCIES_SQL = """
SELECT payment_id, currency AS original,
       amount * max(rate) FILTER (to_currency = 'CHF') AS amount_chf,
       amount * max(rate) FILTER (to_currency = 'EUR') AS amount_eur,
       amount * max(rate) FILTER (to_currency = 'USD') AS amount_usd
FROM payments JOIN exchange_rates USING (currency) GROUP BY payment_id, currency, amount
"""


def payment_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to every currency for which an exchange rate exists."""
    payments_df, rates_df = (
        read_table(spark, data_dir, name) for name in ("payments", "exchange_rates")
    )
    return convert_to_all(payments_df, rates_df).select(
        "payment_id", "to_currency", "rate", "converted"
    )


PAYMENT_RATE_LOOKUP_SQL = """
SELECT payment_id, to_currency, rate, amount * rate AS converted
FROM payments JOIN exchange_rates USING (currency)
"""


def windowed_rate_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert USD payments to EUR using the single rate published for their time window."""
    usd_payments_df = read_table(spark, data_dir, "payments").filter(
        F.col("currency") == "USD"
    )
    converted_df = convert_at_window_rate(
        usd_payments_df, read_table(spark, data_dir, "rate_ticks"), strict=False
    )
    return converted_df.select(
        "payment_id", "amount", "status", "rate", F.col("converted").alias("amount_eur")
    )


WINDOWED_RATE_CONVERSION_SQL = """
SELECT payment_id, amount,
       CASE count(t.rate) WHEN 0 THEN 'no_rate' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       CASE WHEN count(t.rate) = 1 THEN max(t.rate) END AS rate,
       CASE WHEN count(t.rate) = 1 THEN amount * max(t.rate) END AS amount_eur
FROM payments p LEFT JOIN rate_ticks t ON floor(p.epoch_seconds / 100) = floor(t.epoch_seconds / 100)
WHERE currency = 'USD' GROUP BY payment_id, amount
"""


def user_side_table_best_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each payment's best conversion path to EUR using a user-defined step and a broadcast rate table."""
    payments_df = read_table(spark, data_dir, "payments").select(
        "payment_id", "currency", "amount"
    )
    rates = SideTable.as_dict(read_table(spark, data_dir, "exchange_rates"), n_keys=2)
    return generate_rows(
        payments_df,
        BestRateConverter(),
        BestRateConverter.SCHEMA,
        {"rates": rates, "target": "EUR"},
    )


USER_SIDE_TABLE_BEST_RATE_SQL = """
WITH usable AS (SELECT * FROM exchange_rates WHERE isfinite(rate) AND rate > 0),
routes AS (
    SELECT currency, NULL AS via_currency, rate FROM usable WHERE to_currency = 'EUR'
    UNION ALL
    SELECT a.currency, a.to_currency, a.rate * b.rate FROM usable a JOIN usable b ON a.to_currency = b.currency
    WHERE b.to_currency = 'EUR' AND a.currency <> 'EUR' AND a.to_currency NOT IN (a.currency, 'EUR')),
best AS (
    SELECT * FROM routes
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY rate DESC, via_currency NULLS FIRST) = 1)
SELECT payment_id, via_currency, rate, amount * rate AS converted FROM payments LEFT JOIN best USING (currency)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each payment with its subset in a reproducible random 90/10 train/test split."""
    split = split_train_test(read_table(spark, data_dir, "payments"), ["payment_id"])
    return union_labelled(split._asdict(), "subset").select("payment_id", "subset")


def export_four_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payments to JSON, CSV, Avro and Parquet, then read them back."""
    workspace = Workspace(spark, "export")
    schema = parse_compact_schema(_EXPORT_FIELDS)
    export_table(
        spark,
        table_path(data_dir, "payments"),
        _EXPORT_FIELDS,
        workspace.path("payments"),
    )
    export_dfs = {
        fmt: read_files(spark, workspace.path(f"payments/{fmt}"), fmt, schema)
        for fmt in FORMATS
    }
    return union_labelled(export_dfs, "file_format")


EXPORT_FOUR_FORMATS_SQL = """
SELECT unnest(['JSON', 'CSV', 'AVRO', 'PARQUET']) AS file_format, * FROM payments
"""
