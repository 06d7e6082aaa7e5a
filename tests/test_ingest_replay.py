"""Fetch replays against a plain sequential simulation, fetch by fetch."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile

import pytest

from finmart import jobs
from tests.conftest import assert_same_rows, data_root

DEFAULT = dt.date(2019, 1, 1)


def _date(bar_time: str):
    try:
        return dt.date.fromisoformat(bar_time[:10])
    except ValueError:
        return None


def _nan(v):
    return None if v is not None and math.isnan(v) else v


def simulate_prices(rows):
    table: dict[tuple, tuple] = {}
    fetches: dict[tuple, list] = {}
    for r in rows:
        fetches.setdefault((r.fetched_at, r.fetch_id), []).append(r)
    for (fetched_at, _), bars in sorted(fetches.items()):
        for ticker in sorted({b.ticker for b in bars}):
            dates = [k[1] for k in table if k[0] == ticker]
            resume = max(dates) + dt.timedelta(days=1) if dates else DEFAULT
            for b in bars:
                d = _date(b.bar_time)
                if b.ticker == ticker and d is not None and resume <= d < fetched_at.date():
                    table[(ticker, d)] = (
                        ticker, d, _nan(b.open), _nan(b.high), _nan(b.low), _nan(b.close), _nan(b.adj_close), b.volume, fetched_at,
                    )
    return list(table.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_replay(spark, scale):
    root = data_root(scale)
    bars = spark.read.parquet(os.path.join(root, "price_bars.parquet"))
    got = jobs.ingest_prices_incremental(spark, root).collect()
    assert_same_rows(got, simulate_prices(bars.collect()), "ingest_prices_incremental")


def _flatten(body):
    try:
        parsed = json.loads(body)
    except ValueError:
        return []
    rates = parsed.get("rates") if isinstance(parsed, dict) else None
    return [(code, dt.date.fromisoformat(day), rate) for day, per in (rates or {}).items() for code, rate in (per or {}).items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rate_replay(spark, scale):
    root = data_root(scale)
    stored = spark.read.parquet(os.path.join(root, "fx_rates.parquet")).collect()
    payloads = spark.read.parquet(os.path.join(root, "fx_payloads.parquet")).collect()
    table = [list(r) for r in stored]
    for p in sorted(payloads, key=lambda p: (p.fetched_at, p.payload_id)):
        dates = [r[2] for r in table if r[0] == p.base_currency and r[2] is not None]
        resume = max(dates) + dt.timedelta(days=1) if dates else DEFAULT
        for code, d, rate in _flatten(p.body):
            if not resume <= d <= p.fetched_at.date():
                continue
            hits = [r for r in table if r[0] == p.base_currency and r[1] == code and r[2] == d]
            for r in hits:
                r[3], r[4] = rate, p.fetched_at
            if not hits:
                table.append([p.base_currency, code, d, rate, p.fetched_at])
    got = jobs.ingest_rates_incremental(spark, root).collect()
    assert_same_rows(got, [tuple(r) for r in table], "ingest_rates_incremental")
