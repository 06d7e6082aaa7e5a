"""Merchants that stand out: by fraud rate, or as places where cards may have been stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.numeric import rate_or_null


def merchant_fraud_ranking(fact_transactions: DataFrame, dim_merchants: DataFrame) -> DataFrame:
    """Per merchant and month, fraud counts and the rank by fraud rate within the merchant's category.

    Transactions are counted before the join, so it and the ranking see one row
    per merchant and month."""
    monthly = (
        fact_transactions.where(F.col("transaction_date").isNotNull())
        .groupBy(
            "merchant_key",
            F.year("transaction_date").alias("year_number"),
            F.month("transaction_date").alias("month_number"),
        )
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))
    )
    rate = F.col("fraud_count") / F.col("transaction_count")
    peers = Window.partitionBy("category", "year_number", "month_number").orderBy(rate.desc())
    return monthly.join(dim_merchants.select("merchant_key", "merchant_name", "category"), "merchant_key").select(
        "merchant_key",
        "merchant_name",
        "category",
        "year_number",
        "month_number",
        "transaction_count",
        "fraud_count",
        rate_or_null("fraud_count", "transaction_count").alias("fraud_rate"),
        F.rank().over(peers).cast("bigint").alias("category_rank"),
    )


def common_purchase_points(stg_transactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Merchants with the number of cards used there in the days before the card's first fraud.

    Rows collapse to one per merchant and card before they are counted, so a
    busy merchant is spread over its cards."""
    rows = stg_transactions.select("card_number", "merchant_name", "transaction_at", "is_fraud").where(
        "card_number IS NOT NULL AND merchant_name IS NOT NULL AND transaction_at IS NOT NULL"
    )
    first_fraud = rows.where("is_fraud = 1").groupBy("card_number").agg(F.min("transaction_at").alias("first_fraud"))
    at, fraud = F.col("transaction_at"), F.col("first_fraud")
    exposed = (at < fraud) & (at >= fraud - F.make_dt_interval(F.lit(window_days)))
    cards = (
        rows.join(first_fraud, "card_number", "left")
        .groupBy("merchant_name", "card_number")
        .agg(F.max(F.coalesce(exposed, F.lit(False))).alias("exposed"))
    )
    return (
        cards.groupBy("merchant_name")
        .agg(F.count_if("exposed").alias("exposed_cards"), F.count(F.lit(1)).alias("card_count"))
        .where("exposed_cards > 0")
        .withColumn("exposed_share", rate_or_null("exposed_cards", "card_count"))
    )
