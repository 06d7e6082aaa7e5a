"""The full data-test suite passes on clean tables and names planted faults."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from finmart import jobs

SEED = [
    ("EUR", "Euro", "Europe"),
    ("USD", "US Dollar", "North America"),
    ("GBP", "British Pound", "Europe"),
    ("CHF", "Swiss Franc", "Europe"),
    ("JPY", "Japanese Yen", "Asia"),
    ("CAD", "Canadian Dollar", "North America"),
    ("AUD", "Australian Dollar", "Oceania"),
]
TXN_SCHEMA = (
    "trans_date_trans_time timestamp_ntz, cc_num decimal(20,0), merchant string, category string, amt double, "
    "first string, last string, gender string, street string, city string, state string, zip string, lat double, "
    "long double, city_pop bigint, job string, dob date, trans_num string, unix_time bigint, merch_lat double, "
    "merch_long double, is_fraud int, _loaded_at timestamp_ntz"
)
BAR_SCHEMA = (
    "fetch_id bigint, ticker string, fetched_at timestamp_ntz, bar_time string, open double, high double, low double, "
    "close double, adj_close double, volume bigint, dividends double, stock_splits double"
)
RATE_SCHEMA = "base_currency string, target_currency string, date date, rate double, _loaded_at timestamp_ntz"
LOAD = dt.datetime(2021, 1, 5, 6, 0)


def _txn(n, card, gender, fraud, amt=10.0, day=1, merchant="fraud_Acme", ts=None):
    # Made-up cardholders for the test.
    return (
        ts or dt.datetime(2020, 3, day, 12, 0), Decimal(card), merchant, "grocery_pos", amt, "Ann", "Lee", gender,
        "1 Main St", "Springfield", "IL", "01234", 40.0, -89.0, 1000, "Clerk", dt.date(1980, 1, 1), n, None,
        40.1, -89.1, fraud, LOAD,
    )


def _write(spark, txns, bars, rates, seed=SEED):
    root = tempfile.mkdtemp(prefix="clean-")
    spark.createDataFrame(txns, TXN_SCHEMA).write.parquet(f"{root}/card_txns.parquet")
    spark.createDataFrame(bars, BAR_SCHEMA).write.parquet(f"{root}/price_bars.parquet")
    spark.createDataFrame(rates, RATE_SCHEMA).write.parquet(f"{root}/fx_rates.parquet")
    spark.createDataFrame(seed, "currency_code string, currency_name string, region string").write.parquet(
        f"{root}/currency_codes.parquet"
    )
    return root


def _clean(spark):
    txns = [_txn("t1", 4000000000000001, "F", 0), _txn("t2", 4000000000000002, "M", 1, day=2)]
    bars = [
        (1, "AAPL", LOAD, f"2020-03-0{d}", 10.0 + d, 11.0 + d, 9.0 + d, 10.5 + d, 10.4 + d, 100, 0.0, 0.0) for d in (2, 3, 4)
    ]
    rates = [("EUR", t, dt.date(2020, 3, 2), 1.1, LOAD) for t in ("USD", "GBP", "CHF", "JPY", "CAD", "AUD")]
    return txns, bars, rates


def _results(spark, root):
    return {r.test_name: r for r in jobs.quality_suite(spark, root).collect()}


def test_suite_passes_on_clean_tables(spark):
    results = _results(spark, _write(spark, *_clean(spark)))
    assert len(results) == 84
    failed = [name for name, r in results.items() if not r.passed]
    assert failed == []


def test_planted_faults_fail_their_tests(spark):
    txns, bars, rates = _clean(spark)
    txns = txns + [
        _txn(None, 4000000000000003, "F", 0),  # missing transaction number
        _txn("t4", 4000000000000004, "X", 2),  # gender and fraud flag outside their lists
        _txn("t5", 4000000000000005, "M", 0, ts=dt.datetime(2021, 2, 1, 12, 0)),  # after the as-of date
    ]
    bars = bars + [(2, "AAPL", LOAD, "2020-03-05", 10.0, 11.0, 9.0, 0.0, 10.0, 100, 0.0, 0.0)]  # zero close
    rates = rates + [("EUR", "SEK", dt.date(2020, 3, 2), -1.0, LOAD)]  # unknown target, negative rate
    results = _results(spark, _write(spark, txns, bars, rates))
    failing = {name for name, r in results.items() if not r.passed}
    assert failing == {
        "not_null__raw_transactions__trans_num",
        "not_null__stg_transactions__trans_num",
        "not_null__fact_transactions__trans_num",
        "accepted_values__stg_transactions__gender",
        "accepted_values__dim_customers__gender",
        "accepted_values__stg_transactions__is_fraud",
        "accepted_values__fact_transactions__is_fraud",
        "accepted_values__raw_rates__target_currency",
        "accepted_values__stg_exchange_rates__target_currency",
        "check_no_future_transactions",
        "check_positive_prices",
        "check_positive_rates",
    }
