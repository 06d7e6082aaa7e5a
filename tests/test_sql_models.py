"""Spark jobs against their independent SQL formulations, run by DuckDB."""

from __future__ import annotations

import pytest

from finmart import jobs
from finmart.plans import duckdb_sql as sql
from tests.conftest import assert_same_rows, data_root, duckdb_over

CASES = [
    ("stg_transactions", sql.STG_TRANSACTIONS_SQL),
    ("stg_market_prices", sql.STG_MARKET_PRICES_SQL),
    ("stg_exchange_rates", sql.STG_EXCHANGE_RATES_SQL),
    ("dim_currencies", sql.DIM_CURRENCIES_SQL),
    ("dim_customers", sql.DIM_CUSTOMERS_SQL),
    ("dim_merchants", sql.DIM_MERCHANTS_SQL),
    ("dim_securities", sql.DIM_SECURITIES_SQL),
    ("fact_transactions", sql.FACT_TRANSACTIONS_SQL),
    ("fact_daily_prices", sql.FACT_DAILY_PRICES_SQL),
    ("fact_exchange_rates", sql.FACT_EXCHANGE_RATES_SQL),
    ("transaction_volume", sql.TRANSACTION_VOLUME_MONTHLY_SQL),
    ("fraud_rate_trend", sql.FRAUD_RATE_TREND_SQL),
    ("top_merchant_categories", sql.TOP_MERCHANT_CATEGORIES_SQL),
    ("geographic_activity", sql.GEOGRAPHIC_ACTIVITY_SQL),
    ("customer_segments", sql.CUSTOMER_SEGMENTS_SQL),
    ("price_volume_trends", sql.PRICE_VOLUME_TRENDS_SQL),
    ("return_volatility", sql.RETURN_VOLATILITY_SQL),
    ("sector_comparison", sql.SECTOR_COMPARISON_SQL),
    ("drill_across_monthly", sql.DRILL_ACROSS_MONTHLY_SQL),
    ("base_currency_revenue", sql.BASE_CURRENCY_REVENUE_SQL),
    ("currency_exposure", sql.CURRENCY_EXPOSURE_SQL),
    ("market_activity_overlay", sql.MARKET_ACTIVITY_OVERLAY_SQL),
    ("cost_total", sql.COST_TOTAL_SQL),
    ("cost_by_warehouse", sql.COST_BY_WAREHOUSE_SQL),
    ("cost_daily_trend", sql.COST_DAILY_TREND_SQL),
    ("cost_remaining_budget", sql.COST_REMAINING_BUDGET_SQL),
    ("auto_suspend_audit", sql.AUTO_SUSPEND_AUDIT_SQL),
    ("slowest_queries", sql.SLOWEST_QUERIES_SQL),
    ("check_not_null", sql.CHECK_NOT_NULL_SQL),
    ("check_unique_trans_num", sql.CHECK_UNIQUE_TRANS_NUM_SQL),
    ("check_accepted_values", sql.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", sql.CHECK_RELATIONSHIPS_SQL),
    ("check_no_future_transactions", sql.CHECK_NO_FUTURE_TRANSACTIONS_SQL),
    ("check_positive_prices", sql.CHECK_POSITIVE_PRICES_SQL),
    ("check_positive_rates", sql.CHECK_POSITIVE_RATES_SQL),
    ("check_row_count_match", sql.CHECK_ROW_COUNT_MATCH_SQL),
    ("check_unique_combination", sql.CHECK_UNIQUE_COMBINATION_SQL),
    ("check_expression", sql.CHECK_EXPRESSION_SQL),
    ("source_freshness", sql.SOURCE_FRESHNESS_SQL),
    ("layer_row_counts", sql.LAYER_ROW_COUNTS_SQL),
    ("reconcile_counts", sql.RECONCILE_COUNTS_SQL),
    ("ohlcv_normalize", sql.OHLCV_NORMALIZE_SQL),
    ("dim_dates", sql.DIM_DATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, query):
    root = data_root(scale)
    got = getattr(jobs, name)(spark, root).collect()
    want = duckdb_over(root).execute(query).fetchall()
    assert_same_rows(got, want, f"{name}@{scale}")
