"""The warehouse's data tests, freshness grading, row counts and reconciliation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from finmart.functions.calendar import date_literal, timestamp_literal
from finmart.operators import quality
from finmart.operators.lookup import attach_one_row
from finmart.plans.warehouse import Warehouse

# FX targets the warehouse loads, and the accepted codes of staged values.
FX_TARGETS = ["USD", "GBP", "CHF", "JPY", "CAD", "AUD"]
ACCEPTED_GENDERS = ["M", "F"]
ACCEPTED_CUSTOMER_GENDERS = ["M", "F", "U"]
ACCEPTED_FRAUD_FLAGS = [0, 1]

DEFAULT_CHECK_AS_OF = dt.date(2021, 1, 10)
DEFAULT_FRESHNESS_AS_OF = dt.datetime(2021, 1, 20)
FRESHNESS_WARN_DAYS = 7
FRESHNESS_ERROR_DAYS = 30


def check_not_null_staged(stg_transactions: DataFrame) -> DataFrame:
    cols = ["trans_num", "transaction_at", "transaction_date", "transaction_amount", "merchant_name"]
    return quality.check_not_null(stg_transactions, cols, ["trans_num", "_source_loaded_at"])


def check_unique_trans_num(raw_transactions: DataFrame) -> DataFrame:
    return quality.check_unique(raw_transactions.select("trans_num"), ["trans_num"], "n")


def check_accepted_values(stg_transactions: DataFrame, stg_rates: DataFrame) -> DataFrame:
    tests = [
        ("stg_transactions", "gender", stg_transactions, ACCEPTED_GENDERS),
        ("stg_transactions", "is_fraud", stg_transactions, ACCEPTED_FRAUD_FLAGS),
        ("stg_exchange_rates", "target_currency", stg_rates, FX_TARGETS),
    ]
    parts = [
        quality.check_accepted_values(df.select(col), col, values).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "bad_value", "row_count"
        )
        for table, col, df, values in tests
    ]
    return _union(parts)


def relationship_tests(w: Warehouse) -> list[tuple[str, str, DataFrame, DataFrame, str]]:
    """(fact, column, fact df, parent dimension df, parent key column)."""
    return [
        ("fact_transactions", "date_key", w.fact_transactions, w.dim_dates, "date_key"),
        ("fact_transactions", "currency_key", w.fact_transactions, w.dim_currencies, "currency_key"),
        ("fact_transactions", "customer_key", w.fact_transactions, w.dim_customers, "customer_key"),
        ("fact_transactions", "merchant_key", w.fact_transactions, w.dim_merchants, "merchant_key"),
        ("fact_daily_prices", "date_key", w.fact_daily_prices, w.dim_dates, "date_key"),
        ("fact_daily_prices", "currency_key", w.fact_daily_prices, w.dim_currencies, "currency_key"),
        ("fact_daily_prices", "security_key", w.fact_daily_prices, w.dim_securities, "security_key"),
        ("fact_exchange_rates", "date_key", w.fact_exchange_rates, w.dim_dates, "date_key"),
        ("fact_exchange_rates", "base_currency_key", w.fact_exchange_rates, w.dim_currencies, "currency_key"),
        ("fact_exchange_rates", "target_currency_key", w.fact_exchange_rates, w.dim_currencies, "currency_key"),
    ]


def check_relationships(w: Warehouse) -> DataFrame:
    """All ten key tests in one pass: each fact is scanned once for all of its
    foreign keys (exploded to (column, key) rows), keys are reduced to distinct
    values with counts, and one anti join against the union of the parent keys
    leaves the orphans."""
    tests = relationship_tests(w)
    facts_seen: dict[str, tuple[DataFrame, list]] = {}
    parents: dict[tuple[int, str], tuple[str, DataFrame, str]] = {}
    for fact_name, col, fact, parent, pcol in tests:
        pid = f"{id(parent)}:{pcol}"
        parents[(id(parent), pcol)] = (pid, parent, pcol)
        facts_seen.setdefault(fact_name, (fact, []))[1].append((col, pid))
    children = []
    for fact_name, (fact, cols) in facts_seen.items():
        pairs = F.array(
            *[
                F.struct(F.lit(col).alias("column_name"), F.lit(pid).alias("parent"), F.col(col).alias("key_value"))
                for col, pid in cols
            ]
        )
        children.append(
            fact.select(F.explode(pairs).alias("p")).select(F.lit(fact_name).alias("fact_name"), "p.*")
        )
    keys = (
        _union(children)
        .where(F.col("key_value").isNotNull())
        .groupBy("fact_name", "column_name", "parent", "key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parent_keys = _union(
        [df.select(F.lit(pid).alias("parent"), F.col(pcol).alias("key_value")) for pid, df, pcol in parents.values()]
    ).distinct()
    return keys.join(parent_keys, ["parent", "key_value"], "left_anti").select(
        "fact_name", "column_name", "key_value", "row_count"
    )


def check_no_future_transactions(fact_txn: DataFrame, as_of: dt.date = DEFAULT_CHECK_AS_OF) -> DataFrame:
    return fact_txn.where(F.col("transaction_date") > date_literal(as_of)).select(
        "transaction_key", "trans_num", "transaction_date", "_source_loaded_at"
    )


def check_positive_prices(fact_prices: DataFrame) -> DataFrame:
    c = F.col("close_price")
    return fact_prices.where(c.isNull() | (c <= 0)).select("price_key", "ticker_symbol", "price_date", "close_price")


def check_positive_rates(fact_rates: DataFrame) -> DataFrame:
    r = F.col("exchange_rate")
    return fact_rates.where(r.isNull() | (r <= 0)).select(
        "rate_key", "base_currency", "target_currency", "rate_date", "exchange_rate"
    )


def check_row_count_match(fact_txn: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    f = fact_txn.agg(F.count(F.lit(1)).alias("fact_row_count"))
    s = stg_transactions.agg(F.count(F.lit(1)).alias("staging_row_count"))
    return (
        attach_one_row(f, s)
        .where(F.col("fact_row_count") != F.col("staging_row_count"))
        .select(
            "fact_row_count",
            "staging_row_count",
            (F.col("fact_row_count") - F.col("staging_row_count")).alias("difference"),
        )
    )


def check_unique_combination(stg_prices: DataFrame) -> DataFrame:
    return quality.check_unique(stg_prices.select("ticker_symbol", "price_date"), ["ticker_symbol", "price_date"], "n")


def check_high_not_below_low(stg_prices: DataFrame) -> DataFrame:
    bad = quality.check_expression(stg_prices, F.col("high_price") >= F.col("low_price"))
    return bad.select("ticker_symbol", "price_date", "high_price", "low_price", "_source_loaded_at")


def source_freshness(
    raw_transactions: DataFrame,
    price_bars: DataFrame,
    raw_rates: DataFrame,
    as_of: dt.datetime = DEFAULT_FRESHNESS_AS_OF,
    warn_days: int = FRESHNESS_WARN_DAYS,
    error_days: int = FRESHNESS_ERROR_DAYS,
) -> DataFrame:
    latest = _union(
        [
            raw_transactions.agg(F.max("_loaded_at").alias("max_loaded_at")).select(
                F.lit("transactions").alias("source_name"), "max_loaded_at"
            ),
            price_bars.agg(F.max("fetched_at").alias("max_loaded_at")).select(
                F.lit("prices").alias("source_name"), "max_loaded_at"
            ),
            raw_rates.agg(F.max("_loaded_at").alias("max_loaded_at")).select(
                F.lit("rates").alias("source_name"), "max_loaded_at"
            ),
        ]
    )
    m = F.col("max_loaded_at")
    status = (
        F.when(m.isNull() | (m < timestamp_literal(as_of - dt.timedelta(days=error_days))), F.lit("error"))
        .when(m < timestamp_literal(as_of - dt.timedelta(days=warn_days)), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return latest.select("source_name", "max_loaded_at", status.alias("status"))


def count_or_missing(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """One row ``(table_name, row_count)``; -1 when the table cannot be read.

    Counts at once, since a damaged file only shows when it is read."""
    try:
        count = build().count()
    except (PySparkException, Py4JJavaError, OSError, KeyError):
        count = -1
    return spark.createDataFrame([(name, count)], "table_name string, row_count bigint")


def layer_row_counts(spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
    return _union([count_or_missing(spark, name, build) for name, build in tables.items()])


def warehouse_tables(w: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """The fourteen tables of a build, raw tables first."""
    return {
        "raw_transactions": lambda: w.raw("card_txns"),
        "raw_prices": lambda: w.raw("price_bars"),
        "raw_rates": lambda: w.raw("fx_rates"),
        "stg_transactions": lambda: w.stg_transactions,
        "stg_market_prices": lambda: w.stg_market_prices,
        "stg_exchange_rates": lambda: w.stg_exchange_rates,
        "dim_dates": lambda: w.dim_dates,
        "dim_currencies": lambda: w.dim_currencies,
        "dim_customers": lambda: w.dim_customers,
        "dim_merchants": lambda: w.dim_merchants,
        "dim_securities": lambda: w.dim_securities,
        "fact_transactions": lambda: w.fact_transactions,
        "fact_daily_prices": lambda: w.fact_daily_prices,
        "fact_exchange_rates": lambda: w.fact_exchange_rates,
    }


# Staging-to-fact reconciliation rules: (rule, source table, target table).
RECONCILE_RULES = [
    ("transactions", "stg_transactions", "fact_transactions"),
    ("prices", "stg_market_prices", "fact_daily_prices"),
    ("rates", "stg_exchange_rates", "fact_exchange_rates"),
]


def reconcile_counts(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Join the rules to a ``layer_row_counts`` result; a rule passes when both
    counts are readable and equal. Both sides are a handful of rows."""
    rules = spark.createDataFrame(RECONCILE_RULES, "rule_name string, source string, target string")
    src = counts.select(F.col("table_name").alias("source"), F.col("row_count").alias("source_count"))
    tgt = counts.select(F.col("table_name").alias("target"), F.col("row_count").alias("target_count"))
    joined = rules.join(F.broadcast(src), "source", "left").join(F.broadcast(tgt), "target", "left")
    passed = (
        (F.col("source_count") == F.col("target_count"))
        & (F.col("source_count") != -1)
        & (F.col("target_count") != -1)
    )
    return joined.select("rule_name", "source_count", "target_count", F.coalesce(passed, F.lit(False)).alias("passed"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
