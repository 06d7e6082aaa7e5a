"""Reports on the star schema: volumes, fraud, markets and currencies.

Every report aggregates each fact on its own before joining, so no measure is
multiplied by another fact's rows, and every aggregation is a partial
(map-side) aggregation followed by one shuffle on the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.numeric import rate_or_null
from finmart.operators.lookup import attach_one_row


def _fraud_measures(group_cols: list) -> list:
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").cast("decimal(20,2)").alias("total_amount"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    ]


def _with_fraud_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("fraud_rate", rate_or_null("fraud_count", "transaction_count"))


def drill_across_monthly(dim_dates: DataFrame, fact_txn: DataFrame, fact_prices: DataFrame, fact_rates: DataFrame) -> DataFrame:
    """Per calendar month of the date dimension: transaction total, average
    close and average rate, each aggregated on its own fact first."""
    def month_of(c: str) -> list:
        return [F.year(c).cast("int").alias("year_number"), F.month(c).cast("int").alias("month_number")]

    months = dim_dates.select(
        F.col("year_number").cast("int").alias("year_number"), F.col("month_number").cast("int").alias("month_number")
    ).distinct()
    txn = fact_txn.groupBy(*month_of("transaction_date")).agg(
        F.sum("transaction_amount").cast("decimal(20,2)").alias("total_transaction_amount")
    )
    px = fact_prices.groupBy(*month_of("price_date")).agg(F.avg(F.col("close_price").cast("double")).alias("avg_close_price"))
    fx = fact_rates.groupBy(*month_of("rate_date")).agg(
        F.avg(F.col("exchange_rate").cast("double")).alias("avg_exchange_rate")
    )
    keys = ["year_number", "month_number"]
    return (
        months.join(txn, keys, "left")
        .join(px, keys, "left")
        .join(fx, keys, "left")
        .select("year_number", "month_number", "total_transaction_amount", "avg_close_price", "avg_exchange_rate")
    )


def transaction_volume(fact_txn: DataFrame, grain: str = "month") -> DataFrame:
    """Transaction count and amount per day or per month."""
    if grain == "day":
        period = F.col("transaction_date")
    elif grain == "month":
        period = F.trunc("transaction_date", "month")
    else:
        raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")
    return fact_txn.groupBy(period.alias("period_start")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").cast("decimal(20,2)").alias("total_amount"),
    )


def fraud_rate_trend(fact_txn: DataFrame) -> DataFrame:
    monthly = (
        fact_txn.where(F.col("transaction_date").isNotNull())
        .groupBy(
            F.year("transaction_date").cast("int").alias("year_number"),
            F.month("transaction_date").cast("int").alias("month_number"),
        )
        .agg(*_fraud_measures([]))
    )
    return _with_fraud_rate(monthly)


def top_merchant_categories(fact_txn: DataFrame, k: int = 10) -> DataFrame:
    grouped = fact_txn.groupBy("category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").cast("decimal(20,2)").alias("total_amount"),
    )
    return grouped.orderBy(F.col("total_amount").desc_nulls_last(), F.col("category").asc_nulls_last()).limit(k)


def geographic_activity(fact_txn: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """By cardholder state and city. The customer side is the dimension (one
    row per card); the join is left to the adaptive planner."""
    cust = dim_customers.select("customer_key", "state", "city")
    joined = fact_txn.join(cust, "customer_key", "left")
    return _with_fraud_rate(joined.groupBy("state", "city").agg(*_fraud_measures([])))


def customer_segments(fact_txn: DataFrame, dim_customers: DataFrame) -> DataFrame:
    cust = dim_customers.select("customer_key", "age_group", "gender")
    joined = fact_txn.select("customer_key", "transaction_amount", "is_fraud").join(cust, "customer_key", "left")
    return _with_fraud_rate(joined.groupBy("age_group", "gender").agg(*_fraud_measures([])))


def price_volume_trends(fact_prices: DataFrame) -> DataFrame:
    """Monthly first and last close, high, low, volume and trading days."""
    grouped = fact_prices.groupBy(
        "ticker_symbol",
        F.year("price_date").cast("int").alias("year_number"),
        F.month("price_date").cast("int").alias("month_number"),
    ).agg(
        F.min_by(F.struct("close_price"), "price_date").alias("__first"),
        F.max_by(F.struct("close_price"), "price_date").alias("__last"),
        F.max("high_price").alias("month_high"),
        F.min("low_price").alias("month_low"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    return grouped.select(
        "ticker_symbol",
        "year_number",
        "month_number",
        F.col("__first.close_price").alias("first_close"),
        F.col("__last.close_price").alias("last_close"),
        "month_high",
        "month_low",
        "total_volume",
        "trading_days",
    )


def return_volatility(fact_prices: DataFrame) -> DataFrame:
    return fact_prices.groupBy(
        "ticker_symbol",
        F.year("price_date").cast("int").alias("year_number"),
        F.month("price_date").cast("int").alias("month_number"),
    ).agg(
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("volatility"),
        F.count("daily_return").alias("return_days"),
    )


def sector_comparison(fact_prices: DataFrame, dim_securities: DataFrame) -> DataFrame:
    sec = dim_securities.select("security_key", "sector")
    joined = fact_prices.join(sec, "security_key", "left")
    return joined.groupBy("sector").agg(
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("volatility"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count_distinct("ticker_symbol").alias("ticker_count"),
    )


def _month_cols(c: str) -> list:
    return [F.year(c).cast("int").alias("year_number"), F.month(c).cast("int").alias("month_number")]


def base_currency_revenue(
    fact_txn: DataFrame, fact_rates: DataFrame, base: str = "EUR", quote: str = "USD"
) -> DataFrame:
    """Monthly amount converted from ``quote`` to ``base`` at the latest rate
    on or before each transaction date.

    As-of join without a range join: the daily rate table is first reduced to
    one row per distinct transaction date (the latest rate on or before it),
    computed over the small union of rate dates and transaction dates, then
    equi-joined to the transactions. The big side is only aggregated once to
    its distinct dates.
    """
    rates = fact_rates.where(
        (F.col("base_currency") == base) & (F.col("target_currency") == quote) & (F.col("exchange_rate") > 0)
    ).select(F.col("rate_date").alias("d"), F.col("exchange_rate").alias("rate"))
    txn_dates = fact_txn.where(F.col("transaction_date").isNotNull()).select(
        F.col("transaction_date").alias("d")
    ).distinct()
    events = txn_dates.select("d", F.lit(None).cast("decimal(12,6)").alias("rate"), F.lit(1).alias("is_txn")).unionByName(
        rates.select("d", "rate", F.lit(0).alias("is_txn"))
    ).withColumn("y", F.year("d"))
    # Forward-fill within each calendar year (rates sort before a transaction
    # date on the same day: "on or before") ...
    w = Window.partitionBy("y").orderBy("d", "is_txn").rowsBetween(Window.unboundedPreceding, 0)
    in_year = events.withColumn("in_year_rate", F.last("rate", ignorenulls=True).over(w)).where(F.col("is_txn") == 1)
    # ... and carry the last rate of the latest earlier year into dates before
    # a year's first rate. The per-year last rates (one element per calendar
    # year with rates) travel as one array attached to each transaction year.
    year_last = rates.groupBy(F.year("d").alias("ry")).agg(F.max_by("rate", "d").alias("year_rate"))
    years = year_last.agg(F.collect_list(F.struct("ry", "year_rate")).alias("__years"))
    earlier = F.filter("__years", lambda e: e["ry"] < F.col("y"))
    carry = attach_one_row(in_year.select("y").distinct(), years).select(
        "y", F.array_max(earlier)["year_rate"].alias("carry_rate")
    )
    asof = in_year.join(carry, "y", "left").select(
        F.col("d").alias("transaction_date"), F.coalesce("in_year_rate", "carry_rate").alias("asof_rate")
    )
    converted = fact_txn.select("transaction_date", "transaction_amount").join(asof, "transaction_date", "left")
    converted = converted.withColumn(
        "__eur", F.col("transaction_amount").cast("double") / F.col("asof_rate").cast("double")
    )
    return (
        converted.where(F.col("transaction_date").isNotNull())
        .groupBy(*_month_cols("transaction_date"))
        .agg(
            F.sum("transaction_amount").cast("decimal(20,2)").alias("amount_usd"),
            F.round(F.sum("__eur"), 2).alias("amount_eur"),
            F.count_if(F.col("__eur").isNull()).alias("unconverted_count"),
        )
    )


def currency_exposure(fact_txn: DataFrame, fact_rates: DataFrame, dim_currencies: DataFrame, base: str = "EUR") -> DataFrame:
    rates = (
        fact_rates.where(F.col("base_currency") == base)
        .groupBy(*_month_cols("rate_date"), F.col("target_currency").alias("currency_code"))
        .agg(F.avg(F.col("exchange_rate").cast("double")).alias("avg_rate_vs_eur"))
    )
    txn = (
        fact_txn.where(F.col("transaction_date").isNotNull())
        .groupBy(*_month_cols("transaction_date"), "currency_key")
        .agg(F.sum("transaction_amount").alias("__amt"))
    )
    keyed_rates = rates.join(
        dim_currencies.where(F.col("currency_key") != "-1").select("currency_code", "currency_key"),
        "currency_code",
        "left",
    )
    joined = keyed_rates.join(txn, ["year_number", "month_number", "currency_key"], "left")
    return joined.select(
        "year_number",
        "month_number",
        "currency_code",
        "avg_rate_vs_eur",
        F.coalesce(F.col("__amt"), F.lit(0)).cast("decimal(20,2)").alias("transaction_amount"),
    )


def market_activity_overlay(fact_txn: DataFrame, fact_prices: DataFrame) -> DataFrame:
    activity = fact_txn.where(F.col("transaction_date").isNotNull()).groupBy(
        F.col("transaction_date").alias("activity_date")
    ).agg(F.count(F.lit(1)).alias("transaction_count"), F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))
    market = (
        fact_prices.where(F.col("daily_return").isNotNull())
        .groupBy(F.col("price_date").alias("activity_date"))
        .agg(F.avg("daily_return").alias("mean_return"), F.avg(F.abs("daily_return")).alias("mean_abs_return"))
    )
    daily = activity.join(market, "activity_date", "inner").withColumn(
        "fraud_rate", rate_or_null("fraud_count", "transaction_count")
    )
    # One global correlation over the per-day rows, attached to every row.
    stats = daily.agg(
        F.count(F.lit(1)).alias("__n"),
        F.covar_samp(F.col("transaction_count").cast("double"), "mean_abs_return").alias("__cov"),
        F.stddev_samp(F.col("transaction_count").cast("double")).alias("__sx"),
        F.stddev_samp("mean_abs_return").alias("__sy"),
    ).select(
        F.when(
            (F.col("__n") >= 2) & (F.col("__sx") > 0) & (F.col("__sy") > 0),
            F.col("__cov") / (F.col("__sx") * F.col("__sy")),
        ).alias("corr_count_abs_return")
    )
    return attach_one_row(daily, stats).select(
        "activity_date",
        "transaction_count",
        "fraud_count",
        "fraud_rate",
        "mean_return",
        "mean_abs_return",
        "corr_count_abs_return",
    )
