"""Data tests catch planted faults; the suite reports every declared test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from finmart import jobs
from finmart.operators import quality
from finmart.plans import checks
from finmart.plans.quality_suite import DECLARED_TESTS
from tests.conftest import data_root


def test_planted_faults(spark):
    stg = spark.createDataFrame(
        [(None, "X", 2, Decimal("1.00")), ("t1", "M", 0, None), ("t2", "F", 1, Decimal("2.00"))],
        "trans_num string, gender string, is_fraud int, transaction_amount decimal(10,2)",
    )
    nulls = {(r.column_name, r.trans_num) for r in quality.check_not_null(stg, ["trans_num", "transaction_amount"], ["trans_num"]).collect()}
    assert nulls == {("trans_num", None), ("transaction_amount", "t1")}
    bad = {tuple(r) for r in quality.check_accepted_values(stg, "gender", ["M", "F"]).collect()}
    assert bad == {("X", 1)}
    bad = {tuple(r) for r in quality.check_accepted_values(stg, "is_fraud", [0, 1]).collect()}
    assert bad == {("2", 1)}

    prices = spark.createDataFrame(
        [("k1", "AAPL", dt.date(2020, 1, 2), Decimal("0")), ("k2", "AAPL", dt.date(2020, 1, 3), None), ("k3", "AAPL", dt.date(2020, 1, 6), Decimal("-1")), ("k4", "AAPL", dt.date(2020, 1, 7), Decimal("5"))],
        "price_key string, ticker_symbol string, price_date date, close_price decimal(12,4)",
    )
    assert {r.price_key for r in checks.check_positive_prices(prices).collect()} == {"k1", "k2", "k3"}

    staged_prices = spark.createDataFrame(
        [("AAPL", dt.date(2020, 1, 2)), ("AAPL", dt.date(2020, 1, 2)), ("AAPL", dt.date(2020, 1, 3))],
        "ticker_symbol string, price_date date",
    )
    assert [tuple(r) for r in checks.check_unique_combination(staged_prices).collect()] == [("AAPL", dt.date(2020, 1, 2), 2)]

    fact = spark.createDataFrame([("a", "d1"), ("b", "zz"), ("c", None)], "k string, date_key string")
    dim = spark.createDataFrame([("d1",)], "date_key string")
    assert [tuple(r) for r in quality.check_relationships(fact, "date_key", dim, "date_key").collect()] == [("zz", 1)]


def test_freshness_grades(spark):
    as_of = dt.datetime(2021, 1, 20)
    def one(days):
        return spark.createDataFrame([(as_of - dt.timedelta(days=days),)], "_loaded_at timestamp_ntz")
    bars = one(8).withColumnRenamed("_loaded_at", "fetched_at")
    got = {r.source_name: r.status for r in checks.source_freshness(one(6), bars, one(31), as_of).collect()}
    assert got == {"transactions": "pass", "prices": "warn", "rates": "error"}


def test_row_count_mismatch_is_reported(spark):
    f = spark.range(3).toDF("x")
    s = spark.range(4).toDF("x")
    assert [tuple(r) for r in checks.check_row_count_match(f, s).collect()] == [(3, 4, -1)]
    assert checks.check_row_count_match(s, s).count() == 0


def test_suite_covers_every_declared_test(spark):
    declared = sum(
        len(spec.get("not_null", [])) + len(spec.get("unique", [])) + len(spec.get("accepted_values", {})) + len(spec.get("relationships", {}))
        for spec in DECLARED_TESTS.values()
    )
    assert declared == 80
    results = jobs.quality_suite(spark, data_root("sf0.001")).collect()
    assert len(results) == 84 and len({r.test_name for r in results}) == 84
    by_name = {r.test_name: r for r in results}
    # The given feed is dirty: these must fail, others of the kind pass.
    assert not by_name["accepted_values__stg_transactions__gender"].passed
    assert by_name["unique__stg_transactions__trans_num"].passed
    assert by_name["relationships__fact_transactions__customer_key"].passed
    assert all(r.passed == (r.failing_rows == 0) for r in results)
