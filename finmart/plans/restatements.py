"""How monthly figures changed as later loads arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.operators.dedup import dedup_latest
from finmart.operators.lookup import attach_one_row
from finmart.plans.staging import clean_transactions, transaction_version_order

MONEY = "decimal(20,2)"


def monthly_restatements(raw: DataFrame) -> DataFrame:
    """Per load date and month, the transaction count and amount known then, and their change.

    A transaction's staged version changes only on dates that loaded it again, so
    each new version adds itself to its month and takes the one before it out of
    its own. Those changes, summed per load date and month, give every state of
    the table in one pass instead of one staging run per load date."""
    cleaned = clean_transactions(raw).withColumn("known_on", F.to_date("_source_loaded_at"))
    versions = dedup_latest(
        cleaned.where(F.col("known_on").isNotNull()), ["trans_num", "known_on"], transaction_version_order()
    ).select(
        "trans_num",
        "known_on",
        F.struct(
            F.trunc("transaction_date", "month").alias("month"),
            F.coalesce("transaction_amount", F.lit(0)).cast(MONEY).alias("amount"),
        ).alias("now"),
    )
    before = F.lag("now").over(Window.partitionBy("trans_num").orderBy("known_on"))
    added = F.struct(F.col("now.month").alias("month"), F.lit(1).alias("n"), F.col("now.amount").alias("amount"))
    removed = F.struct(
        F.col("before.month").alias("month"), F.lit(-1).alias("n"), (-F.col("before.amount")).cast(MONEY).alias("amount")
    )
    changes = (
        versions.withColumn("before", before)
        .select("known_on", F.inline(F.array(added, removed)))
        .where(F.col("month").isNotNull())
        .groupBy("known_on", "month")
        .agg(F.sum("n").alias("n"), F.sum("amount").cast(MONEY).alias("amount"))
    )

    # Months stay in the report on load dates that left them as they were.
    load_dates = raw.agg(F.collect_set(F.to_date("_loaded_at")).alias("dates"))
    first = changes.groupBy("month").agg(F.min("known_on").alias("first"))
    states = attach_one_row(first, load_dates).select(
        "month", F.explode(F.filter("dates", lambda d: d >= F.col("first"))).alias("known_on")
    )
    so_far = Window.partitionBy("month").orderBy("known_on")
    count_change = F.coalesce("n", F.lit(0)).cast("bigint")
    amount_change = F.coalesce("amount", F.lit(0)).cast(MONEY)
    return states.join(changes, ["known_on", "month"], "left").select(
        "known_on",
        F.year("month").alias("year_number"),
        F.month("month").alias("month_number"),
        F.sum(count_change).over(so_far).alias("transaction_count"),
        F.sum(amount_change).over(so_far).cast(MONEY).alias("total_amount"),
        count_change.alias("count_change"),
        amount_change.alias("amount_change"),
    )
