"""Load-by-load replays end where a full build does; reruns change nothing."""

from __future__ import annotations

import os
import tempfile

import pytest

from finmart import jobs
from finmart.plans import history, pipeline, staging
from finmart.plans.warehouse import Warehouse
from finmart.storage import TableStore
from tests.conftest import assert_same_rows, data_root


def test_price_replay_equals_full_build(spark):
    root = data_root("sf0.001")
    got = jobs.fact_daily_prices_incremental(spark, root).collect()
    assert_same_rows(got, jobs.fact_daily_prices(spark, root).collect(), "prices")


def test_snapshot_history_invariants(spark):
    root = data_root("odd")
    w = Warehouse(spark, root)
    store = TableStore(spark, tempfile.mkdtemp(prefix="snap-"))
    snaps = history.replay_snapshots(store, w.raw("card_txns")).collect()
    by_card: dict = {}
    for r in snaps:
        by_card.setdefault(r.card_number, []).append(r)
    assert len({r.scd_id for r in snaps}) == len(snaps)
    for versions in by_card.values():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(1 for v in versions if v.valid_to is None) <= 1
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
    # The open versions describe the cards as the customer dimension does.
    open_rows = {r.card_number: (r.city, r.state, r.zip_code, r.job) for r in snaps if r.valid_to is None}
    dim = {
        r.card_number: (r.city, r.state, r.zip_code, r.job)
        for r in w.dim_customers.where("card_number IS NOT NULL").collect()
    }
    last_load = max(r._loaded_at for r in w.raw("card_txns").select("_loaded_at").collect())
    present = {
        r.card_number
        for r in staging.stage_transactions(w.raw("card_txns")).where("card_number IS NOT NULL").select("card_number").distinct().collect()
    }
    assert set(open_rows) <= present and last_load is not None
    assert {k: v for k, v in dim.items() if k in open_rows} == open_rows


def test_daily_run_twice_changes_nothing(spark):
    root = data_root("sf0.001")
    w = Warehouse(spark, root)
    store = TableStore(spark, tempfile.mkdtemp(prefix="daily-"))
    args = (spark, store, w.raw("card_txn_files"), w.raw("price_bars"), w.raw("fx_payloads"), w.currency_codes)
    first = pipeline.daily_full_run(*args, initial_rates=w.raw("fx_rates"))
    before = {n: sorted(map(tuple, store.read(n).collect()), key=repr) for n in ("fact_transactions", "fact_daily_prices", "fact_exchange_rates", "snap_customers", "raw_prices", "raw_rates")}
    second = pipeline.daily_full_run(*args)
    after = {n: sorted(map(tuple, store.read(n).collect()), key=repr) for n in before}
    assert before == after
    tables = [sorted(map(tuple, run.summary.drop("duration_seconds").collect())) for run in (first, second)]
    assert tables[0] == tables[1]
    assert all(r.duration_seconds > 0 for r in second.summary.collect())
    statuses = {r.run_status for r in second.summary.collect()}
    assert len(statuses) == 1
    assert {r.run_failed for r in second.summary.collect()} == {not second.tests.where("NOT passed").isEmpty()}
    assert os.path.isdir(store.root)


def test_full_build_writes_every_model_once(spark):
    from finmart.plans.warehouse import MODEL_NAMES, full_build

    root = data_root("sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="build-"))
    built = full_build(spark, root, store)
    fresh = Warehouse(spark, root)
    for name in MODEL_NAMES:
        assert_same_rows(built.model(name).collect(), fresh.model(name).collect(), name)
