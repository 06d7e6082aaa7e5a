"""Facts: transactions, daily prices and daily FX rates.

Lookups against dimensions that are built from the fact's own staged rows
(calendar, customers, merchants, securities) are derived from the hashed
natural key: every non-NULL natural key has a dimension row by construction,
so the key is known without joining the largest table to a growing
dimension. Lookups against the currency seed are joins to one row per code,
which the planner broadcasts when the seed measures small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.functions.keys import UNKNOWN_KEY, natural_key_lookup, surrogate_key
from finmart.functions.securities import trading_currency
from finmart.operators.dedup import dedup_latest
from finmart.operators.lookup import dimension_lookup
from finmart.plans.dimensions import SPINE_END, SPINE_START, date_key_lookup
from finmart.schemas import FACT_DAILY_PRICES, FACT_EXCHANGE_RATES, FACT_TRANSACTIONS, names

REPORTING_CURRENCY = "USD"


def currency_key_of(df: DataFrame, code_col: str, out_col: str, currency_codes: DataFrame) -> DataFrame:
    """Add ``out_col`` = the currency dimension's key of ``code_col``, the unknown key for other codes.

    The seed is reduced to one row per code, so a repeated code can't repeat
    fact rows."""
    codes = currency_codes.select("currency_code").where(F.col("currency_code").isNotNull()).distinct()
    codes = codes.withColumn("currency_key", surrogate_key("currency_code"))
    return dimension_lookup(df, codes, {code_col: "currency_code"}, "currency_key", out_col)


def transactions_to_fact(
    spark: SparkSession,
    stg_transactions: DataFrame,
    currency_codes: DataFrame,
    spine: tuple[dt.date, dt.date] = (SPINE_START, SPINE_END),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fact rows for staged transactions (full build or a delta), or only some ``columns`` of them."""
    # One code for all rows: its key is a scalar subquery on the seed, not a join.
    reporting = currency_codes.where(F.col("currency_code") == REPORTING_CURRENCY).agg(F.max(surrogate_key("currency_code")))
    keys = {
        "transaction_key": surrogate_key("trans_num"),
        "date_key": date_key_lookup("transaction_date", *spine),
        "currency_key": F.coalesce(reporting.scalar(), F.lit(UNKNOWN_KEY)),
        "customer_key": natural_key_lookup("card_number"),
        "merchant_key": natural_key_lookup("merchant_name"),
    }
    return stg_transactions.select(*[keys[c].alias(c) if c in keys else F.col(c) for c in columns or names(FACT_TRANSACTIONS)])


def latest_price_rows(stg_prices: DataFrame) -> DataFrame:
    """One staged row per (ticker, date): latest load, then greater fetch id."""
    order = [F.col("_source_loaded_at").desc_nulls_last()]
    if "fetch_id" in stg_prices.columns:
        order.append(F.col("fetch_id").desc_nulls_last())
    return dedup_latest(stg_prices, ["ticker_symbol", "price_date"], order)


def daily_return(close: str = "close_price", prev: str = "__prev_close"):
    """round((close - prev) / prev, 6) in exact decimals, as double; NULL
    without a previous row or for a NULL or zero previous close."""
    return F.round(F.try_divide(F.col(close) - F.col(prev), F.col(prev)), 6).cast("double")


def price_rows_to_fact(
    spark: SparkSession,
    price_rows: DataFrame,
    currency_codes: DataFrame,
    spine: tuple[dt.date, dt.date] = (SPINE_START, SPINE_END),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Keys and lookups for one-row-per-(ticker, date) price rows; daily_return
    is left NULL for the caller to fill."""
    t = F.col("ticker_symbol")
    with_ccy = price_rows.withColumn("__trading_currency", trading_currency(t))
    with_key = currency_key_of(with_ccy, "__trading_currency", "currency_key", currency_codes)
    return with_key.select(
        surrogate_key("ticker_symbol", "price_date").alias("price_key"),
        date_key_lookup("price_date", *spine).alias("date_key"),
        "currency_key",
        natural_key_lookup(t).alias("security_key"),
        "ticker_symbol",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "adjusted_close_price",
        "volume",
        F.lit(None).cast("double").alias("daily_return"),
        "price_date",
        "_source_loaded_at",
        *keep,
    )


def with_daily_return(fact_rows: DataFrame) -> DataFrame:
    """Fill daily_return from the previous row of the same ticker by date.

    Partitioned by ticker: one row per trading day, so each partition stays
    small however many tickers there are."""
    w = Window.partitionBy("ticker_symbol").orderBy("price_date")
    prev = F.lag("close_price").over(w)
    return fact_rows.withColumn("__prev_close", prev).withColumn("daily_return", daily_return()).drop("__prev_close")


def fact_daily_prices(
    spark: SparkSession,
    stg_prices: DataFrame,
    currency_codes: DataFrame,
    spine: tuple[dt.date, dt.date] = (SPINE_START, SPINE_END),
) -> DataFrame:
    rows = price_rows_to_fact(spark, latest_price_rows(stg_prices), currency_codes, spine)
    return with_daily_return(rows).select(*names(FACT_DAILY_PRICES))


def latest_rate_rows(stg_rates: DataFrame) -> DataFrame:
    """One staged row per (base, target, date): latest load, then larger rate."""
    return dedup_latest(
        stg_rates,
        ["base_currency", "target_currency", "rate_date"],
        [F.col("_source_loaded_at").desc_nulls_last(), F.col("exchange_rate").desc_nulls_last()],
    )


def rate_rows_to_fact(
    spark: SparkSession,
    rate_rows: DataFrame,
    currency_codes: DataFrame,
    spine: tuple[dt.date, dt.date] = (SPINE_START, SPINE_END),
) -> DataFrame:
    keyed = currency_key_of(rate_rows, "base_currency", "base_currency_key", currency_codes)
    keyed = currency_key_of(keyed, "target_currency", "target_currency_key", currency_codes)
    return keyed.select(
        surrogate_key("base_currency", "target_currency", "rate_date").alias("rate_key"),
        date_key_lookup("rate_date", *spine).alias("date_key"),
        "base_currency_key",
        "target_currency_key",
        "base_currency",
        "target_currency",
        "exchange_rate",
        F.lit(None).cast("decimal(14,6)").alias("rate_change"),
        "rate_date",
        "_source_loaded_at",
    )


def with_rate_change(fact_rows: DataFrame) -> DataFrame:
    """rate_change = rate minus the previous row's rate of the pair, 6 places."""
    w = Window.partitionBy("base_currency", "target_currency").orderBy("rate_date")
    change = F.round(F.col("exchange_rate") - F.lag("exchange_rate").over(w), 6).cast("decimal(14,6)")
    return fact_rows.withColumn("rate_change", change)


def fact_exchange_rates(
    spark: SparkSession,
    stg_rates: DataFrame,
    currency_codes: DataFrame,
    spine: tuple[dt.date, dt.date] = (SPINE_START, SPINE_END),
) -> DataFrame:
    rows = rate_rows_to_fact(spark, latest_rate_rows(stg_rates), currency_codes, spine)
    return with_rate_change(rows).select(*names(FACT_EXCHANGE_RATES))
