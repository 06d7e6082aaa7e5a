"""Reports that set transactions and prices against the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.calendar import is_weekend
from finmart.functions.numeric import rate_or_null
from finmart.operators.lookup import attach_one_row


def card_activity_by_weekday(fact_transactions: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Per year and weekday, card activity and fraud, in total and per calendar day.

    Transactions are summed per day first; the calendar then adds the days without any."""
    daily = fact_transactions.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("transaction_amount").alias("amount"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
    )
    days = dim_dates.join(daily, "date_key", "left")
    active = F.when(F.col("n") > 0, F.col("date_day"))
    span = days.agg(F.min(active).alias("from_day"), F.max(active).alias("to_day"))
    grouped = (
        attach_one_row(days, span)
        .where(F.col("date_day").between(F.col("from_day"), F.col("to_day")))
        .groupBy("year_number", "day_of_week", "day_of_week_name", "is_trading_day")
        .agg(
            F.count(F.lit(1)).alias("calendar_days"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("transaction_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
            F.coalesce(F.sum("fraud"), F.lit(0)).alias("fraud_count"),
        )
    )
    return grouped.withColumn("fraud_rate", rate_or_null("fraud_count", "transaction_count")).withColumn(
        "transactions_per_day", F.col("transaction_count") / F.col("calendar_days")
    )


def trading_calendar_gaps(fact_daily_prices: DataFrame, dim_securities: DataFrame) -> DataFrame:
    """Weekdays on which a ticker has no price row between its first and its last.

    A day on which no other ticker of the exchange has a row counts as a market
    holiday; any other missing bar should be fetched again."""
    traded = (
        fact_daily_prices.where(F.col("price_date").isNotNull())
        .select("security_key", "ticker_symbol", "price_date")
        .join(dim_securities.select("security_key", "exchange"), "security_key")
    )
    previous = F.lag("price_date").over(Window.partitionBy("ticker_symbol").orderBy("price_date"))
    missing = (
        traded.withColumn("previous", previous)
        .where(F.date_diff("price_date", "previous") > 1)
        .select(
            "ticker_symbol",
            "exchange",
            F.explode(F.sequence(F.date_add("previous", 1), F.date_sub("price_date", 1))).alias("missing_date"),
        )
        .where(~is_weekend("missing_date"))
    )
    peers = traded.groupBy("exchange", F.col("price_date").alias("missing_date")).agg(F.count(F.lit(1)).alias("n"))
    trading = F.coalesce("n", F.lit(0)).cast("bigint")
    return missing.join(peers, ["exchange", "missing_date"], "left").select(
        "ticker_symbol", "missing_date", "exchange", trading.alias("peers_trading"), (trading == 0).alias("market_closed")
    )
