"""Compute-usage and cost analytics over metering, pool and query-history logs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.calendar import timestamp_literal
from finmart.operators.lookup import attach_one_row
from finmart.streaming.time import ntz_to_instant

DEFAULT_PRICE_PER_CREDIT = Decimal("3.00")
DEFAULT_BUDGET = Decimal("400.00")
DEFAULT_SLOW_QUERY_AS_OF = dt.datetime(2021, 2, 1)

# Auto-suspend grades: seconds thresholds and labels.
SUSPEND_GOOD_MAX = 60
SUSPEND_REVIEW_MAX = 300
SUSPEND_GOOD = "✅ Good"
SUSPEND_REVIEW = "⚠️ Consider lowering"
SUSPEND_TOO_HIGH = "❌ Too high — costs risk"

MONEY = "decimal(22,2)"


def _price(price: Decimal):
    return F.lit(price).cast("decimal(10,2)")


def cost_total(metering: DataFrame, price: Decimal = DEFAULT_PRICE_PER_CREDIT) -> DataFrame:
    total = F.sum("credits_used")
    return metering.agg(
        total.cast(MONEY).alias("total_credits_used"),
        (total * _price(price)).cast(MONEY).alias("estimated_cost_usd"),
    )


def cost_by_warehouse(metering: DataFrame, price: Decimal = DEFAULT_PRICE_PER_CREDIT) -> DataFrame:
    total = F.sum("credits_used")
    grouped = metering.groupBy("warehouse_name").agg(
        total.cast(MONEY).alias("credits_used"),
        (total * _price(price)).cast(MONEY).alias("estimated_cost_usd"),
        F.count(F.lit(1)).alias("num_intervals"),
    )
    return grouped.orderBy(F.col("credits_used").desc_nulls_last(), F.col("warehouse_name").asc_nulls_last())


def cost_daily_trend(metering: DataFrame) -> DataFrame:
    grouped = metering.groupBy(F.to_date("start_time").alias("usage_date"), "warehouse_name").agg(
        F.sum("credits_used").cast(MONEY).alias("credits_used")
    )
    return grouped.orderBy(F.col("usage_date").desc_nulls_last(), F.col("warehouse_name").asc_nulls_last())


def cost_remaining_budget(
    metering: DataFrame, budget: Decimal = DEFAULT_BUDGET, price: Decimal = DEFAULT_PRICE_PER_CREDIT
) -> DataFrame:
    total = F.sum("credits_used")
    return metering.agg(
        (F.lit(budget).cast("decimal(12,2)") - total * _price(price)).cast(MONEY).alias("estimated_remaining_usd"),
        total.cast(MONEY).alias("total_credits_used"),
    )


def auto_suspend_audit(pools: DataFrame) -> DataFrame:
    s = F.col("auto_suspend")
    status = (
        F.when(s <= SUSPEND_GOOD_MAX, F.lit(SUSPEND_GOOD))
        .when(s <= SUSPEND_REVIEW_MAX, F.lit(SUSPEND_REVIEW))
        .otherwise(F.lit(SUSPEND_TOO_HIGH))
    )
    return pools.where(F.col("deleted_on").isNull()).select(
        F.col("name").alias("warehouse_name"),
        F.col("size").alias("warehouse_size"),
        s.cast("int").alias("auto_suspend_seconds"),
        F.col("auto_resume"),
        status.alias("suspend_status"),
    )


def slowest_queries(history: DataFrame, as_of: dt.datetime = DEFAULT_SLOW_QUERY_AS_OF, days: int = 7, k: int = 20) -> DataFrame:
    """The ``k`` longest queries started in the ``days`` days before ``as_of``.

    The filter reaches the scan; the limit plans as a per-partition top-k
    followed by a final top-k, so no partition sorts more than it holds."""
    since = timestamp_literal(as_of - dt.timedelta(days=days))
    recent = history.where(F.col("start_time") >= since)
    top = recent.orderBy(F.col("total_elapsed_time").desc_nulls_last(), F.col("query_id").asc_nulls_last()).limit(k)
    return top.select(
        "query_id",
        "query_text",
        "warehouse_name",
        "execution_status",
        (F.col("total_elapsed_time").cast("double") / 1000).alias("elapsed_seconds"),
        "credits_used_cloud_services",
        "start_time",
    )


HOUR = 3_600_000_000  # microseconds


def _by_hour(df: DataFrame, *keep: str) -> DataFrame:
    """One row per clock hour that ``[start_time, end_time)`` touches, with its part of that hour in microseconds."""
    spans = df.select(
        *keep,
        F.unix_micros(ntz_to_instant(F.col("start_time"))).alias("__from"),
        F.unix_micros(ntz_to_instant(F.col("end_time"))).alias("__to"),
    ).where("__to > __from")
    hours = F.sequence(F.floor(F.col("__from") / HOUR), F.floor((F.col("__to") - 1) / HOUR))
    hour = F.col("__hour")
    return spans.withColumn("__hour", F.explode(hours)).select(
        *keep,
        "__hour",
        F.greatest("__from", hour * HOUR).alias("__from"),
        F.least("__to", (hour + 1) * HOUR).alias("__to"),
    )


def query_cost_chargeback(
    metering: DataFrame, history: DataFrame, price: Decimal = DEFAULT_PRICE_PER_CREDIT
) -> DataFrame:
    """Metered credits per month, pool and user, shared by the running time of the users' queries.

    Intervals and queries meet on pool and clock hour, so only those of the same
    hour are compared, and a long query is spread over its hours. Credits of an
    interval in which nothing ran go to a NULL user."""
    interval = ["warehouse_name", "start_time", "end_time"]
    metered = metering.groupBy(*interval).agg(F.sum("credits_used").cast("double").alias("credits"))
    slots = _by_hour(metered, *interval)
    queries = _by_hour(history, "warehouse_name", "user_name").select(
        "warehouse_name", "user_name", "__hour", F.col("__from").alias("__q_from"), F.col("__to").alias("__q_to")
    )
    overlap = F.least("__to", "__q_to") - F.greatest("__from", "__q_from")
    running = (
        slots.join(queries, ["warehouse_name", "__hour"])
        .withColumn("ran", overlap)
        .where("ran > 0")
        .groupBy(*interval, "user_name")
        .agg(F.sum("ran").alias("ran"))
    )
    share = F.col("ran") / F.sum("ran").over(Window.partitionBy(*interval))
    charged = metered.join(running.withColumn("share", share), interval, "left")
    credits = F.sum(F.col("credits") * F.coalesce("share", F.lit(1.0)))
    return charged.groupBy(
        F.trunc("start_time", "month").alias("usage_month"), "warehouse_name", "user_name"
    ).agg(
        F.coalesce(credits, F.lit(0.0)).alias("credits_used"),
        (F.coalesce(credits, F.lit(0.0)) * float(price)).alias("estimated_cost_usd"),
    )


def auto_suspend_savings(pools: DataFrame, history: DataFrame, recommended_seconds: int = SUSPEND_GOOD_MAX) -> DataFrame:
    """How long each live pool runs under its auto-suspend setting, and under the recommended one.

    A query keeps its pool running from its start until the setting's seconds after its end, or
    for good without a setting; nothing runs beyond the last end in the history. A query adds the part
    of its period that no earlier start of the pool covers, so periods needn't be built. The
    latest end so far is found per pool and hour of starts, and carried over by one row per
    hour, which spreads a busy pool over many tasks."""
    start = F.unix_micros(ntz_to_instant(F.col("start_time")))
    end = F.unix_micros(ntz_to_instant(F.col("end_time")))
    queries = history.where(F.col("warehouse_name").isNotNull()).select(
        "warehouse_name", start.alias("from"), F.greatest(start, end).alias("to"), F.floor(start / HOUR).alias("hour")
    )
    in_hour = Window.partitionBy("warehouse_name", "hour").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("warehouse_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = queries.groupBy("warehouse_name", "hour").agg(F.max("to").alias("last"))
    hours = hours.select("warehouse_name", "hour", F.max("last").over(earlier).alias("carried"))
    placed = queries.withColumn("busy_until", F.max("to").over(in_hour)).join(hours, ["warehouse_name", "hour"])
    placed = placed.withColumn("busy_until", F.greatest("busy_until", "carried"))
    placed = attach_one_row(placed, history.agg(F.max(end).alias("closing"))).where(F.col("from") <= F.col("closing"))

    live = pools.where(F.col("deleted_on").isNull()).select(
        F.col("name").alias("warehouse_name"), F.col("auto_suspend").cast("int").alias("auto_suspend_seconds")
    )
    now = F.greatest("auto_suspend_seconds", F.lit(0))
    advised = F.least(now, F.lit(recommended_seconds))
    now = F.when(F.col("auto_suspend_seconds").isNotNull(), now)
    advised = F.when(F.col("auto_suspend_seconds").isNotNull(), advised).otherwise(F.lit(recommended_seconds))

    def stopped(busy_until: str, setting):
        """When a pool stops that was busy until then; NULL if it never was."""
        after = F.coalesce(F.col(busy_until) + setting.cast("bigint") * 1_000_000, F.col("closing"))
        return F.when(F.col(busy_until).isNotNull(), F.least(after, F.col("closing")))

    def running(setting):
        covered = F.greatest(F.col("from"), F.coalesce(stopped("busy_until", setting), F.col("from")))
        return F.coalesce(F.sum(F.greatest(stopped("to", setting) - covered, F.lit(0))), F.lit(0))

    def starts(setting):
        before = stopped("busy_until", setting)
        return F.count_if(F.col("from").isNotNull() & (before.isNull() | (before < F.col("from"))))

    def seconds(micros: str):
        return (F.col(micros).cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(20,6)")

    totals = live.join(placed, "warehouse_name", "left").groupBy("warehouse_name", "auto_suspend_seconds").agg(
        running(now).alias("ran"), starts(now).alias("start_count"),
        running(advised).alias("would_run"), starts(advised).alias("recommended_start_count"),
    )
    return totals.select(
        "warehouse_name",
        "auto_suspend_seconds",
        seconds("ran").alias("running_seconds"),
        "start_count",
        seconds("would_run").alias("recommended_seconds"),
        "recommended_start_count",
        (seconds("ran") - seconds("would_run")).cast("decimal(20,6)").alias("saved_seconds"),
    )
