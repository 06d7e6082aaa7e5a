"""Dimensions: calendar, currencies, customers, merchants and securities.

Each keyed dimension carries a hashed surrogate key and, except the calendar,
a default member with key '-1' for facts whose lookup finds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.calendar import age_group, date_literal, day_of_week, is_weekend
from finmart.functions.keys import UNKNOWN_KEY, surrogate_key
from finmart.functions.securities import security_exchange, security_name, security_sector, trading_currency
from finmart.functions.text import concat_name
from finmart.operators.dedup import dedup_latest, most_frequent_per_key
from finmart.operators.lookup import append_default_member
from finmart.schemas import DIM_CUSTOMERS, names

# Calendar range of the date dimension (inclusive).
SPINE_START = dt.date(2019, 1, 1)
SPINE_END = dt.date(2026, 12, 31)
# Reference date for customer ages.
DEFAULT_AS_OF = dt.date(2021, 1, 10)


def date_spine(spark: SparkSession, start: dt.date = SPINE_START, end: dt.date = SPINE_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel."""
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(date_literal(start), F.col("id").cast("int")).alias("date_day"))


def dim_dates(spark: SparkSession, start: dt.date = SPINE_START, end: dt.date = SPINE_END) -> DataFrame:
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        surrogate_key(d).alias("date_key"),
        d,
        day_of_week(d).alias("day_of_week"),
        F.dayname(d).alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.monthname(d).alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        is_weekend(d).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        ((F.month(d) == 1) & (F.dayofmonth(d) == 1)).alias("is_year_start"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
        (~is_weekend(d)).alias("is_trading_day"),
    )


def date_key_lookup(date_col: str, start: dt.date = SPINE_START, end: dt.date = SPINE_END):
    """The date dimension's key for ``date_col``: the calendar has every day of
    its range, so the key is the hash of the date inside the range and the
    unknown key outside it -- no join against the calendar is needed."""
    d = F.col(date_col)
    inside = d.isNotNull() & (d >= date_literal(start)) & (d <= date_literal(end))
    return F.when(inside, surrogate_key(d)).otherwise(F.lit(UNKNOWN_KEY))


def dim_currencies(spark: SparkSession, seed: DataFrame) -> DataFrame:
    dim = seed.select(
        surrogate_key("currency_code").alias("currency_key"),
        F.col("currency_code").cast("string"),
        F.col("currency_name").cast("string"),
        F.col("region").cast("string"),
    )
    return append_default_member(
        spark,
        dim,
        {"currency_key": UNKNOWN_KEY, "currency_code": "UNK", "currency_name": "Unknown Currency", "region": "Unknown"},
    )


def customer_version_order() -> list:
    """The row that describes a card: latest load, later purchase, larger
    transaction number; NULLs last."""
    return [
        F.col("_source_loaded_at").desc_nulls_last(),
        F.col("transaction_at").desc_nulls_last(),
        F.col("trans_num").desc_nulls_last(),
    ]


CUSTOMER_ATTRIBUTES = [
    "first_name",
    "last_name",
    "gender",
    "street",
    "city",
    "state",
    "zip_code",
    "latitude",
    "longitude",
    "city_pop",
    "job",
    "date_of_birth",
]


def latest_customer_rows(stg_transactions: DataFrame) -> DataFrame:
    """One staged row per card_number (NULL cards form one group)."""
    cols = ["card_number", *CUSTOMER_ATTRIBUTES, "_source_loaded_at", "transaction_at", "trans_num"]
    return dedup_latest(stg_transactions.select(*cols), ["card_number"], customer_version_order())


def dim_customers(spark: SparkSession, stg_transactions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    latest = latest_customer_rows(stg_transactions)
    dim = latest.select(
        surrogate_key("card_number").alias("customer_key"),
        "card_number",
        "first_name",
        "last_name",
        concat_name("first_name", "last_name").alias("full_name"),
        "gender",
        "street",
        "city",
        "state",
        "zip_code",
        "latitude",
        "longitude",
        "city_pop",
        "job",
        "date_of_birth",
        age_group("date_of_birth", as_of).alias("age_group"),
    ).select(*names(DIM_CUSTOMERS))
    return append_default_member(
        spark,
        dim,
        {
            "customer_key": UNKNOWN_KEY,
            "first_name": "Unknown",
            "last_name": "Customer",
            "full_name": "Unknown Customer",
            "gender": "U",
            "age_group": "Unknown",
        },
    )


def dim_merchants(spark: SparkSession, stg_transactions: DataFrame) -> DataFrame:
    """Per cleaned merchant name, its most frequent (category, coordinates)."""
    attrs = ["category", "merchant_latitude", "merchant_longitude"]
    top = most_frequent_per_key(stg_transactions.select("merchant_name", *attrs), "merchant_name", attrs)
    dim = top.select(surrogate_key("merchant_name").alias("merchant_key"), "merchant_name", *attrs)
    return append_default_member(
        spark, dim, {"merchant_key": UNKNOWN_KEY, "merchant_name": "Unknown Merchant", "category": "unknown"}
    )


def dim_securities(spark: SparkSession, stg_market_prices: DataFrame) -> DataFrame:
    tickers = stg_market_prices.select("ticker_symbol").distinct()
    t = F.col("ticker_symbol")
    dim = tickers.select(
        surrogate_key(t).alias("security_key"),
        t,
        security_name(t).alias("security_name"),
        security_exchange(t).alias("exchange"),
        security_sector(t).alias("sector"),
        trading_currency(t).alias("trading_currency"),
    )
    return append_default_member(
        spark,
        dim,
        {
            "security_key": UNKNOWN_KEY,
            "ticker_symbol": "UNK",
            "security_name": "Unknown Security",
            "exchange": "Unknown",
            "sector": "Unknown",
            "trading_currency": "UNK",
        },
    )
