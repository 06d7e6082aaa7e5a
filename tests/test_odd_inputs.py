"""Loaders and upserts on inputs that are easy to get wrong. All rows are made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from finmart.functions.keys import surrogate_key
from finmart.plans.checks import count_or_missing
from finmart.plans.facts import currency_key_of
from finmart.sources.fx import fx_json_flatten

LOADED = dt.datetime(2021, 1, 1)
LINES = "file_name string, line_number long, line string"


def test_rate_that_is_no_number_keeps_the_others(spark):
    body = '{"rates": {"2020-10-01": {"USD": 1.25, "GBP": "n/a", "CHF": null}}}'
    got = fx_json_flatten(spark.createDataFrame([(1, "EUR", body)], "payload_id long, base_currency string, body string"))
    assert {r.target_currency: r.rate for r in got.collect()} == {"USD": 1.25, "GBP": None, "CHF": None}


def test_unreadable_table_counts_as_missing(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).coalesce(1).write.parquet(path)
    table = spark.read.parquet(path)
    for file in (tmp_path / "t").glob("*.parquet"):
        file.write_bytes(b"damaged")
    for check in (tmp_path / "t").glob(".*.crc"):
        check.write_bytes(b"")
    assert tuple(count_or_missing(spark, "t", lambda: table.where("id >= 0")).first()) == ("t", -1)


def test_currency_codes_unknown_and_repeated(spark):
    codes = spark.createDataFrame([("USD",), ("USD",), (None,)], "currency_code string")
    rows = spark.createDataFrame([("USD",), ("ZZZ",), (None,)], "code string")
    got = currency_key_of(rows, "code", "key", codes).withColumn("usd", surrogate_key(F.lit("USD"))).collect()
    assert sorted((r.code or "", r.key == r.usd, r.key == "-1") for r in got) == [("", False, True), ("USD", True, False), ("ZZZ", False, True)]
