"""Plan shape: no Python in the hot path, pushdown and partial top-1."""

from __future__ import annotations

import re

import pytest

from finmart import jobs
from tests.conftest import data_root

BATCH_JOBS = [
    "stg_transactions", "dim_customers", "dim_merchants", "dim_securities", "fact_transactions",
    "fact_daily_prices", "fact_exchange_rates", "drill_across_monthly", "fraud_rate_trend",
    "geographic_activity", "customer_segments", "base_currency_revenue", "currency_exposure",
    "market_activity_overlay", "card_velocity_alerts", "card_activity_sessions", "card_amount_outliers",
    "merchant_distance_fraud", "rolling_volatility_20d", "check_relationships", "csv_format_scan",
    "fx_json_flatten", "slowest_queries",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_cartesian_or_global_window(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
    # A window without a partition key would run in a single task.
    assert not re.search(r"Window \[.*?\], \[\], \[", plan), f"{name}: unpartitioned window"


def test_dedup_limits_before_the_shuffle(spark):
    plan = _plan(jobs.stg_transactions(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(jobs.slowest_queries(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan
    plan = _plan(jobs.cost_total(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<credits_used:decimal(12,2)>" in plan
