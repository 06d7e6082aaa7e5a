"""Analytics and incremental-loading jobs against their SQL formulations."""

from __future__ import annotations

import pytest

from finmart import jobs
from finmart.plans import duckdb_sql as sql
from tests.conftest import assert_same_rows, data_root, duckdb_over

CASES = [
    ("card_velocity_alerts", sql.CARD_VELOCITY_ALERTS_SQL),
    ("card_activity_sessions", sql.CARD_ACTIVITY_SESSIONS_SQL),
    ("merchant_distance_fraud", sql.MERCHANT_DISTANCE_FRAUD_SQL),
    ("card_amount_outliers", sql.CARD_AMOUNT_OUTLIERS_SQL),
    ("rolling_volatility_20d", sql.ROLLING_VOLATILITY_20D_SQL),
    ("raw_duplicate_report", sql.RAW_DUPLICATE_REPORT_SQL),
    ("high_water_filter", sql.HIGH_WATER_FILTER_SQL),
    ("resume_date_per_ticker", sql.RESUME_DATE_PER_TICKER_SQL),
    ("resume_date_global", sql.RESUME_DATE_GLOBAL_SQL),
    ("backfill_windows", sql.BACKFILL_WINDOWS_SQL),
    ("card_spend_profile", sql.CARD_SPEND_PROFILE_SQL),
    ("fraud_feature_table", sql.FRAUD_FEATURE_TABLE_SQL),
    ("fraud_rule_comparison", sql.FRAUD_RULE_COMPARISON_SQL),
    ("return_correlations", sql.RETURN_CORRELATIONS_SQL),
    ("security_returns_eur", sql.SECURITY_RETURNS_EUR_SQL),
    ("auto_suspend_savings", sql.AUTO_SUSPEND_SAVINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, query):
    root = data_root(scale)
    got = getattr(jobs, name)(spark, root).collect()
    want = duckdb_over(root).execute(query).fetchall()
    assert_same_rows(got, want, f"{name}@{scale}")
