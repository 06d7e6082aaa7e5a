"""Investigation reports against plain loops over the collected rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from finmart import jobs
from finmart.functions.calendar import date_literal
from finmart.plans import staging
from finmart.plans.warehouse import Warehouse
from tests.conftest import data_root

SCALES = ["sf0.001", "odd"]


def _keyed(rows, *keys):
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_restatements_equal_staging_of_each_load_date(spark, scale):
    root = data_root(scale)
    raw = Warehouse(spark, root).raw("card_txns")
    got = _keyed(jobs.monthly_restatements(spark, root).collect(), "known_on", "year_number", "month_number")
    dates = sorted({r[0] for r in raw.select(F.to_date("_loaded_at")).distinct().collect()})
    assert {k[0] for k in got} == set(dates)
    before: dict = {}
    seen = 0
    for day in (dates[0], *dates[1:]) if scale == "sf0.001" else dates[:6]:
        staged = staging.stage_transactions(raw.where(F.to_date("_loaded_at") <= date_literal(day)))
        counts: dict = defaultdict(lambda: [0, 0])
        for r in staged.select("transaction_date", "transaction_amount").collect():
            if r.transaction_date is not None:
                month = counts[(r.transaction_date.year, r.transaction_date.month)]
                month[0] += 1
                month[1] += r.transaction_amount or 0
        now = {m: tuple(counts[m]) for m in {*counts, *before}}
        for month, (n, amount) in now.items():
            row, (n0, amount0) = got[(day, *month)], before.get(month, (0, 0))
            assert (row.transaction_count, row.total_amount) == (n, amount)
            assert (row.count_change, row.amount_change) == (n - n0, amount - amount0)
        assert len(now) == sum(k[0] == day for k in got)
        before, seen = now, seen + 1
    assert seen > 1


@pytest.mark.parametrize("scale", SCALES)
def test_merchant_reports(spark, scale):
    root = data_root(scale)
    w = Warehouse(spark, root)
    merchants = {r.merchant_key: r for r in w.dim_merchants.collect()}
    counts, frauds = Counter(), Counter()
    for r in w.fact_transactions.select("merchant_key", "transaction_date", "is_fraud").collect():
        if r.transaction_date is not None:
            key = (r.merchant_key, r.transaction_date.year, r.transaction_date.month)
            counts[key] += 1
            frauds[key] += r.is_fraud == 1
    rates = defaultdict(list)
    for key, n in counts.items():
        rates[(merchants[key[0]].category, *key[1:])].append(frauds[key] / n)
    got = _keyed(jobs.merchant_fraud_ranking(spark, root).collect(), "merchant_key", "year_number", "month_number")
    assert set(got) == set(counts)
    for key, r in got.items():
        assert (r.transaction_count, r.fraud_count) == (counts[key], frauds[key])
        higher = sum(x > frauds[key] / counts[key] for x in rates[(r.category, *key[1:])])
        assert r.category_rank == 1 + higher

    rows = [
        r
        for r in w.stg_transactions.select("card_number", "merchant_name", "transaction_at", "is_fraud").collect()
        if None not in (r.card_number, r.merchant_name, r.transaction_at)
    ]
    first: dict = {}
    for r in rows:
        if r.is_fraud == 1:
            first[r.card_number] = min(first.get(r.card_number, r.transaction_at), r.transaction_at)
    cards, exposed = defaultdict(set), defaultdict(set)
    for r in rows:
        cards[r.merchant_name].add(r.card_number)
        fraud = first.get(r.card_number)
        if fraud and fraud - dt.timedelta(days=30) <= r.transaction_at < fraud:
            exposed[r.merchant_name].add(r.card_number)
    found = {r.merchant_name: (r.exposed_cards, r.card_count) for r in jobs.common_purchase_points(spark, root).collect()}
    assert found == {m: (len(c), len(cards[m])) for m, c in exposed.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_calendar_reports(spark, scale):
    root = data_root(scale)
    w = Warehouse(spark, root)
    first, last = dt.date(2019, 1, 1), dt.date(2026, 12, 31)
    rows = [r for r in w.fact_transactions.collect() if r.transaction_date and first <= r.transaction_date <= last]
    day, end = min(r.transaction_date for r in rows), max(r.transaction_date for r in rows)
    days = Counter()
    while day <= end:
        days[(day.year, day.weekday())] += 1
        day += dt.timedelta(days=1)
    counts = Counter((r.transaction_date.year, r.transaction_date.weekday()) for r in rows)
    got = _keyed(jobs.card_activity_by_weekday(spark, root).collect(), "year_number", "day_of_week")
    assert {k: (r.calendar_days, r.transaction_count) for k, r in got.items()} == {k: (n, counts[k]) for k, n in days.items()}
    assert sum(r.total_amount for r in got.values()) == sum(r.transaction_amount or 0 for r in rows)
    assert all(r.is_trading_day == (k[1] < 5) for k, r in got.items())

    exchange = {r.ticker_symbol: r.exchange for r in w.dim_securities.collect()}
    traded = defaultdict(set)
    for r in w.fact_daily_prices.select("ticker_symbol", "price_date").collect():
        traded[r.ticker_symbol].add(r.price_date)
    expected = set()
    for ticker, dates in traded.items():
        day = min(dates)
        while day < max(dates):
            if day not in dates and day.weekday() < 5:
                peers = sum(day in d for t, d in traded.items() if exchange[t] == exchange[ticker])
                expected.add((ticker, day, exchange[ticker], peers, peers == 0))
            day += dt.timedelta(days=1)
    assert {tuple(r) for r in jobs.trading_calendar_gaps(spark, root).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_chargeback_shares_all_credits_by_running_time(spark, scale):
    root = data_root(scale)
    w = Warehouse(spark, root)
    queries = defaultdict(list)
    for q in w.raw("query_log").collect():
        queries[q.warehouse_name].append(q)
    expected = defaultdict(float)
    total = 0.0
    for m in w.raw("wh_metering").collect():
        ran = defaultdict(float)
        for q in queries[m.warehouse_name]:
            seconds = (min(q.end_time, m.end_time) - max(q.start_time, m.start_time)).total_seconds()
            if seconds > 0:
                ran[q.user_name] += seconds
        credits = float(m.credits_used or 0)
        total += credits
        for user, seconds in (ran or {None: 1.0}).items():
            expected[(m.start_time.date().replace(day=1), m.warehouse_name, user)] += credits * seconds / sum(ran.values() or [1.0])
    got = _keyed(jobs.query_cost_chargeback(spark, root).collect(), "usage_month", "warehouse_name", "user_name")
    assert {k: r.credits_used for k, r in got.items()} == pytest.approx(dict(expected))
    assert sum(r.credits_used for r in got.values()) == pytest.approx(total)
