"""Loads that depend on order, and what loads report about themselves."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from finmart.plans import pipeline
from finmart.plans.warehouse import Warehouse
from finmart.storage import TableStore
from tests.conftest import data_root


def test_failed_model_still_leaves_a_summary(spark, tmp_path):
    w = Warehouse(spark, data_root("sf0.001"))
    store = TableStore(spark, str(tmp_path))
    result = pipeline.daily_full_run(
        spark, store, w.raw("card_txn_files"), w.raw("price_bars"), w.raw("fx_payloads"),
        w.currency_codes.select("region"), initial_rates=w.raw("fx_rates"),
    )
    with pytest.raises(PySparkException):
        result.raise_for_failures()
    summary = {r.table_name: (r.row_count, r.run_failed) for r in store.read("run_summary").collect()}
    assert summary["fact_transactions"] == (-1, True)
    assert summary["raw_transactions"][0] > 0
