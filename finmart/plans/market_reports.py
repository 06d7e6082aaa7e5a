"""Reports that compare securities with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def return_correlations(fact_prices: DataFrame, min_days: int = 20) -> DataFrame:
    """Correlation of daily returns for every pair of tickers with at least ``min_days`` common dates.

    Returns meet on their date, and each pair is summed up before the shuffle. NULL where a
    series is constant over the common dates."""
    returns = fact_prices.where("daily_return IS NOT NULL AND ticker_symbol IS NOT NULL AND price_date IS NOT NULL")
    a = returns.select("price_date", F.col("ticker_symbol").alias("ticker_a"), F.col("daily_return").cast("double").alias("a"))
    b = returns.select("price_date", F.col("ticker_symbol").alias("ticker_b"), F.col("daily_return").cast("double").alias("b"))
    pairs = a.join(b, "price_date").where("ticker_a < ticker_b").groupBy("ticker_a", "ticker_b").agg(
        F.count(F.lit(1)).alias("common_days"),
        F.covar_pop("a", "b").alias("covariance"),
        (F.stddev_pop("a") * F.stddev_pop("b")).alias("scale"),
        ((F.min("a") == F.max("a")) | (F.min("b") == F.max("b"))).alias("constant"),
    )
    correlation = F.when(~F.col("constant"), F.round(F.try_divide("covariance", "scale"), 6))
    return pairs.where(F.col("common_days") >= min_days).select("ticker_a", "ticker_b", "common_days", correlation.alias("correlation"))


def security_returns(fact_prices: DataFrame, fact_rates: DataFrame, dim_securities: DataFrame, base: str = "EUR") -> DataFrame:
    """Each security's monthly return in ``base`` currency, split into its price's and its currency's part.

    A month closes with its last positive price, converted at the latest rate on or before that
    day. Rates are looked up once per currency and closing day, not per security."""
    month = [F.year("price_date").alias("year_number"), F.month("price_date").alias("month_number")]
    closes = (
        fact_prices.where("close_price > 0 AND price_date IS NOT NULL")
        .groupBy("ticker_symbol", *month)
        .agg(F.max("price_date").alias("month_end_date"), F.max_by("close_price", "price_date").alias("close_price"))
    )
    currencies = dim_securities.select(F.col("ticker_symbol").alias("__ticker"), "trading_currency")
    closes = closes.join(currencies, F.col("ticker_symbol").eqNullSafe(F.col("__ticker")), "left").drop("__ticker")

    quoted = fact_rates.where((F.col("base_currency") == base) & (F.col("exchange_rate") > 0)).select(
        F.col("target_currency").alias("trading_currency"), F.col("rate_date").alias("month_end_date"), "exchange_rate"
    )
    asked = closes.select("trading_currency", "month_end_date").distinct().withColumn("asked", F.lit(True))
    until = Window.partitionBy("trading_currency").orderBy("month_end_date").rangeBetween(Window.unboundedPreceding, 0)
    latest = quoted.where("month_end_date IS NOT NULL").unionByName(asked, allowMissingColumns=True).select(
        "trading_currency",
        "month_end_date",
        "asked",
        F.max(F.when(F.col("exchange_rate").isNotNull(), F.struct("month_end_date", "exchange_rate"))).over(until)["exchange_rate"].alias("rate"),
    )
    priced = closes.join(latest.where("asked").drop("asked"), ["trading_currency", "month_end_date"], "left")
    rate = F.when(F.col("trading_currency") == base, F.lit(1.0)).otherwise(F.col("rate").cast("double"))
    priced = priced.withColumn("rate", rate).withColumn("close", F.col("close_price").cast("double"))
    priced = priced.withColumn("close_eur", F.col("close") / F.col("rate"))

    in_order = Window.partitionBy("ticker_symbol").orderBy("year_number", "month_number")

    def change(now: str, before: str):
        return F.round(F.col(now) / F.lag(before).over(in_order) - 1, 6)

    return priced.select(
        "ticker_symbol",
        "year_number",
        "month_number",
        "month_end_date",
        "trading_currency",
        "close_price",
        "close_eur",
        change("close", "close").alias("price_return"),
        F.round(F.lag("rate").over(in_order) / F.col("rate") - 1, 6).alias("currency_return"),
        change("close_eur", "close_eur").alias("return_eur"),
    )
