"""The caller owns the session: results must not depend on its time zone."""

from __future__ import annotations

from finmart import jobs
from tests.conftest import data_root, normalized

TIME_JOBS = [
    "fraud_rate_trend", "slowest_queries", "source_freshness", "card_velocity_alerts", "card_activity_sessions",
    "cost_daily_trend", "high_water_filter", "ingest_transaction_files", "dim_dates", "check_no_future_transactions",
]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    root = data_root("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = {n: normalized(getattr(jobs, n)(spark, root).collect()) for n in TIME_JOBS}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for tz in ("America/Los_Angeles", "Asia/Kolkata"):
        assert [n for n in TIME_JOBS if results[tz][n] != results["UTC"][n]] == [], tz
