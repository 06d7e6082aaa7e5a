"""Fact rows that fail a data test, against the suite's own counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from finmart.plans import quality_suite
from finmart.plans.quarantine import ROW_KEYS, quarantine_failed_rows
from finmart.plans.warehouse import MODEL_NAMES, full_build
from finmart.sources.prices import ohlcv_normalize
from finmart.storage import TableStore
from tests.conftest import assert_same_rows, data_root

CUSTOM = {"check_no_future_transactions", "check_positive_prices", "check_positive_rates"}


def _failing(w, facts) -> dict:
    """Failing rows per row test, as the suite counts them over a build with these facts."""
    tables = {name: getattr(w, name) for name in MODEL_NAMES} | facts
    tables |= {"raw_transactions": w.raw("card_txns"), "raw_prices": ohlcv_normalize(w.raw("price_bars")), "raw_rates": w.raw("fx_rates")}
    tables |= {"currency_codes": w.currency_codes, "snap_customers": w.dim_customers.select(F.lit(1).alias("card_number"))}
    results = quality_suite.run_suite({n: (lambda df=df: df) for n, df in tables.items()}, persist=False).collect()
    of_rows = [r for r in results if r.test_name in CUSTOM or ("__fact_" in r.test_name and not r.test_name.startswith("unique"))]
    return {r.test_name: r.failing_rows for r in of_rows if r.failing_rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_held_rows_are_those_that_the_suite_counts(spark, tmp_path, scale):
    store = TableStore(spark, str(tmp_path))
    w = full_build(spark, data_root(scale), store)
    if scale == "sf0.001":
        # Made up for the test: a rate of zero, a missing price, and keys without a parent.
        rates, prices = w.fact_exchange_rates, w.fact_daily_prices
        first = F.col("rate_date") == rates.agg(F.min("rate_date")).first()[0]
        w.fact_exchange_rates = store.write("odd_rates", rates.withColumns({
            "exchange_rate": F.when(first, 0).otherwise(F.col("exchange_rate")).cast("decimal(12,6)"),
            "date_key": F.when(first, "gone").otherwise(F.col("date_key")),
        }))
        last = F.col("price_date") == prices.agg(F.max("price_date")).first()[0]
        w.fact_daily_prices = store.write("odd_prices", prices.withColumn("close_price", F.when(~last, F.col("close_price"))))
    facts = {name: getattr(w, name) for name in ROW_KEYS}
    found = quarantine_failed_rows(kept := TableStore(spark, str(tmp_path / "quarantine")), w)
    assert kept.exists("fact_transactions_merchant_key_orphans")  # of known size before the fact meets them
    listed = found.listing().collect()
    assert listed
    assert Counter(r.test_name for r in listed) == _failing(w, facts)
    assert _failing(w, found.clean) == {}
    for name, fact in facts.items():
        held = found.held[name].drop("failed_tests")
        assert_same_rows(found.clean[name].unionByName(held).collect(), fact.collect(), name)
