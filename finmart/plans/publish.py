"""Publishing a build to the catalog, one namespace per layer.

Raw tables are registered in place (external tables over their Parquet
folders); staging models are published as views over them (re-evaluated on
read, nothing stored); dimensions and facts as tables stored under a given
location. Every object carries a table description and every column a
description, kept in the catalog so readers can discover what each column
means.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_DESCRIPTIONS = {
    "stg_transactions": "Cleaned card transactions, latest loaded version per transaction number.",
    "stg_market_prices": "Typed daily price bars with normalized tickers, one row per fetched bar.",
    "stg_exchange_rates": "Typed daily FX rates with normalized currency codes, one row per loaded rate.",
    "dim_dates": "Calendar days with calendar parts and flags.",
    "dim_currencies": "Currencies from the seed, plus the unknown member.",
    "dim_customers": "Latest attributes of each card, with full name and age group.",
    "dim_merchants": "Merchants with their most frequent category and coordinates.",
    "dim_securities": "Securities with name, exchange, sector and trading currency.",
    "fact_transactions": "One row per transaction with dimension keys.",
    "fact_daily_prices": "One row per ticker and trading day with the daily return.",
    "fact_exchange_rates": "One row per currency pair and day with the change from the previous rate.",
}

COLUMN_DESCRIPTIONS = {
    "trans_num": "Transaction number from the card feed (natural key).",
    "transaction_key": "Hashed key of the transaction number.",
    "transaction_at": "Purchase time (no time zone).",
    "transaction_date": "Purchase date.",
    "transaction_amount": "Amount in USD.",
    "card_number": "Card number; identifies the customer.",
    "merchant_name": "Merchant name without the feed's prefix.",
    "category": "Merchant category, lower case.",
    "is_fraud": "1 when the transaction was labelled fraudulent.",
    "_source_loaded_at": "Load time of the source row.",
    "date_key": "Key of the calendar day.",
    "currency_key": "Key of the currency.",
    "customer_key": "Key of the customer (card).",
    "merchant_key": "Key of the merchant.",
    "security_key": "Key of the security.",
    "price_key": "Hashed key of ticker and date.",
    "rate_key": "Hashed key of base, target and date.",
    "ticker_symbol": "Ticker, trimmed and upper case.",
    "price_date": "Trading day.",
    "daily_return": "Close over the previous trading row's close, minus one, 6 places.",
    "rate_date": "Rate day.",
    "exchange_rate": "Target units per one base unit.",
    "rate_change": "Rate minus the previous row's rate of the pair.",
    "base_currency": "Base currency code.",
    "target_currency": "Target currency code.",
    "age_group": "Age band from the birth year.",
    "full_name": "First and last name.",
}


def _described(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(c).alias(c, metadata={"comment": COLUMN_DESCRIPTIONS.get(c, c.replace("_", " "))}) for c in df.columns]
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish(
    spark: SparkSession,
    raw_root: str,
    tables: Mapping[str, DataFrame],
    location: str,
    prefix: str = "finmart",
) -> DataFrame:
    """Create ``<prefix>_raw`` (external tables over ``raw_root``),
    ``<prefix>_staging`` (views) and ``<prefix>_marts`` (tables under
    ``location``), attach descriptions, and return the published catalog."""
    from finmart.plans.staging_views import STAGING_VIEWS

    raw_ns, staging_ns, marts_ns = f"{prefix}_raw", f"{prefix}_staging", f"{prefix}_marts"
    for ns in (raw_ns, staging_ns, marts_ns):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(ns)}")
    for raw in ("card_txns", "price_bars", "fx_rates"):
        path = f"{raw_root.rstrip('/')}/{raw}.parquet".replace("'", "''")
        # Re-point the catalog entry at this folder; dropping an external
        # table removes only the entry, never its files.
        spark.sql(f"DROP TABLE IF EXISTS {_q(raw_ns)}.{_q(raw)}")
        spark.sql(f"CREATE TABLE {_q(raw_ns)}.{_q(raw)} USING parquet LOCATION '{path}'")
    published = []
    for name, text in STAGING_VIEWS.items():
        comment = TABLE_DESCRIPTIONS.get(name, name).replace("'", "''")
        spark.sql(
            f"CREATE OR REPLACE VIEW {_q(staging_ns)}.{_q(name)} COMMENT '{comment}' AS "
            + text.format(raw=_q(raw_ns))
        )
        published.append((staging_ns, name, "VIEW", TABLE_DESCRIPTIONS.get(name)))
    for name, df in tables.items():
        full = f"{_q(marts_ns)}.{_q(name)}"
        _described(df).write.mode("overwrite").option("path", f"{location}/{marts_ns}/{name}").saveAsTable(
            f"{marts_ns}.{name}"
        )
        comment = TABLE_DESCRIPTIONS.get(name, name).replace("'", "''")
        spark.sql(f"COMMENT ON TABLE {full} IS '{comment}'")
        published.append((marts_ns, name, "TABLE", TABLE_DESCRIPTIONS.get(name)))
    return spark.createDataFrame(published, "namespace string, table_name string, table_type string, description string")
