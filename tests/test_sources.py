"""Landed CSV lines, FX payloads and price bars on hand-built odd rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import tempfile

from pyspark.sql import functions as F
from finmart.sources.fx import fx_json_flatten
from finmart.sources.prices import ohlcv_normalize
from tests.conftest import data_root

LINES = "file_name string, line_number bigint, line string"


def test_fx_flatten(spark):
    payloads = spark.createDataFrame(
        [
            (1, "EUR", json.dumps({"base": "XXX", "rates": {"2020-01-02": {"USD": 1.1, "GBP": 0.8}}})),
            (2, "EUR", json.dumps({"rates": {}})),
            (3, "EUR", "{oops"),
            (4, "AUD", json.dumps({"rates": {"2020-01-03": {"MXN": None}}})),
        ],
        "payload_id bigint, base_currency string, body string",
    )
    got = sorted(tuple(r) for r in fx_json_flatten(payloads).collect())
    assert got == [
        (1, "EUR", "GBP", dt.date(2020, 1, 2), 0.8),
        (1, "EUR", "USD", dt.date(2020, 1, 2), 1.1),
        (4, "AUD", "MXN", dt.date(2020, 1, 3), None),
    ]


def test_fx_flatten_matches_python_json(spark):
    root = data_root("odd")
    payloads = spark.read.parquet(os.path.join(root, "fx_payloads.parquet"))
    want = []
    for r in payloads.collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        rates = body.get("rates") if isinstance(body, dict) else None
        for day, per in (rates or {}).items():
            for code, rate in (per or {}).items():
                want.append((r.payload_id, r.base_currency, code, dt.date.fromisoformat(day), rate))
    got = [tuple(r) for r in fx_json_flatten(payloads).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_bar_dates_and_nan(spark):
    bars = spark.createDataFrame(
        [("X", "2020-01-02 00:00:00+09:00", float("nan"), 5), ("X", "2020-01-03", 1.5, None)],
        "ticker string, bar_time string, close double, volume bigint",
    ).select("ticker", "bar_time", *[F.col("close").alias(c) for c in ("open", "high", "low", "close", "adj_close")], "volume")
    got = [(r.date, r.close, r.volume) for r in ohlcv_normalize(bars).collect()]
    assert got == [(dt.date(2020, 1, 2), None, 5), (dt.date(2020, 1, 3), 1.5, None)]


def test_seed_and_conform(spark):
    from finmart.operators.lookup import conform
    from finmart.sources.seed import read_seed

    folder = tempfile.mkdtemp(prefix="seed-")
    with open(os.path.join(folder, "currency_codes.csv"), "w", encoding="utf-8") as fh:
        fh.write("currency_code,currency_name,region\nEUR,Euro,Europe\nUSD,US Dollar,North America\n")
    seed = read_seed(spark, os.path.join(folder, "currency_codes.csv"))
    assert [tuple(r) for r in seed.collect()] == [("EUR", "Euro", "Europe"), ("USD", "US Dollar", "North America")]

    df = spark.createDataFrame([("x", "12", "extra")], "ticker string, volume string, junk string")
    stamp = dt.datetime(2021, 1, 1)
    out = conform(df, [("ticker", "string"), ("date", "date"), ("volume", "bigint"), ("_loaded_at", "timestamp_ntz")], {"_loaded_at": stamp})
    assert out.dtypes == [("ticker", "string"), ("date", "date"), ("volume", "bigint"), ("_loaded_at", "timestamp_ntz")]
    assert tuple(out.first()) == ("x", None, 12, stamp)
