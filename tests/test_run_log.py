"""The daily job's log: two runs over the same deliveries, a failed load and a failed model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finmart import jobs
from finmart.plans import pipeline
from finmart.plans.run_log import LOADS, TASKS, WHOLE_RUN
from finmart.plans.warehouse import Warehouse
from finmart.storage import TableStore
from tests.conftest import data_root


def _statuses(log, number):
    return {r.task_name: r.status for r in log.collect() if r.run_number == number}


def test_two_runs_over_the_same_deliveries(spark):
    root = data_root("sf0.001")
    rows = {(r.run_number, r.task_name): r for r in jobs.daily_run_log(spark, root).collect()}
    assert set(rows) == {(n, task) for n in (1, 2) for task in (*TASKS, WHOLE_RUN)}
    parsed = jobs.ingest_transaction_files(spark, root).count()
    bars = jobs.ingest_prices_incremental(spark, root).count()
    known = Warehouse(spark, root).raw("fx_rates")
    rates = jobs.ingest_rates_incremental(spark, root).exceptAll(known).count()
    assert [rows[1, task].rows_loaded for task in LOADS] == [parsed, bars, rates]
    assert [rows[2, task].rows_loaded for task in LOADS] == [parsed, 0, 0]
    for (number, task), r in rows.items():
        assert r.duration_seconds > 0
        assert (r.rows_loaded is None) == (task not in LOADS)
        if task in ("tests", WHOLE_RUN):
            assert r.status == rows[number, "tests"].status
        else:
            assert r.status == "completed"


def test_runs_that_fail_are_logged(spark, tmp_path):
    """Made-up faults: payloads without their body, then a currency table without its codes."""
    w = Warehouse(spark, data_root("sf0.001"))
    store = TableStore(spark, str(tmp_path))
    deliveries = (w.raw("card_txn_files"), w.raw("price_bars"))
    with pytest.raises(pipeline.LoadError):
        pipeline.daily_full_run(spark, store, *deliveries, w.raw("fx_payloads").drop("body"), w.currency_codes, initial_rates=w.raw("fx_rates"))
    first = _statuses(store.read("run_log"), 1)
    assert {task for task, status in first.items() if status == "failed"} == {"ingest_rates", WHOLE_RUN}
    assert {task for task, status in first.items() if status == "completed"} == {"ingest_transactions", "ingest_prices"}

    result = pipeline.daily_full_run(spark, store, *deliveries, w.raw("fx_payloads"), w.currency_codes.select(F.lit("x").alias("region")))
    assert result.error is not None
    second = _statuses(store.read("run_log"), 2)
    assert {task for task, status in second.items() if status != "completed"} == {"marts", "tests", WHOLE_RUN}
    assert second["tests"] == "not started"
    assert _statuses(store.read("run_log"), 1) == first
