"""Scalar helpers on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from finmart.functions import cents_to_dollars, concat_name, safe_divide, strip_prefix, surrogate_key
from finmart.functions.calendar import age_group
from finmart.functions.securities import security_exchange, security_name, security_sector, trading_currency
from finmart.operators.incremental import fetch_windows
from finmart.plans.dimensions import dim_dates


def test_strip_prefix(spark):
    rows = [("fraud_Acme ",), ("FRAUD_Acme",), ("fraudster",), (" fraud_Acme",), ("fraud",), (None,)]
    df = spark.createDataFrame(rows, "m string")
    got = [r[0] for r in df.select(strip_prefix("m")).collect()]
    assert got == ["Acme", "Acme", "ter", "fraud_Acme", "fraud", None]


def test_concat_name_null(spark):
    df = spark.createDataFrame([("Ada", None), ("Ada", "L")], "a string, b string")
    assert [r[0] for r in df.select(concat_name("a", "b")).collect()] == [None, "Ada L"]


def test_amount_cast_half_up_and_overflow(spark):
    df = spark.createDataFrame([(1.005,)], "amt double")
    assert df.select(F.col("amt").cast("decimal(10,2)")).first()[0] == Decimal("1.01")
    big = spark.createDataFrame([(100000000.0,)], "amt double")
    with pytest.raises(ArithmeticException):
        big.select(F.col("amt").cast("decimal(10,2)")).collect()


@pytest.mark.parametrize(
    "day,dow,name,week,flags",
    [
        (dt.date(2021, 1, 1), 4, "Fri", 53, {"is_year_start": True, "is_trading_day": True, "is_weekend": False}),
        (dt.date(2020, 2, 29), 5, "Sat", 9, {"is_month_end": True, "is_weekend": True, "is_trading_day": False}),
        (dt.date(2024, 12, 30), 0, "Mon", 1, {"is_year_end": False, "is_weekend": False}),
    ],
)
def test_calendar(spark, day, dow, name, week, flags):
    row = dim_dates(spark, day, day).first()
    assert row.day_of_week == dow and row.day_of_week_name == name and row.week_of_year == week
    assert row.date_key == hashlib.md5(day.isoformat().encode()).hexdigest()
    for k, v in flags.items():
        assert getattr(row, k) is v
    assert row.year_number == day.year


def test_dim_dates_range_is_inclusive(spark):
    assert dim_dates(spark).count() == 2922


def test_age_group(spark):
    dobs = [dt.date(2001, 1, 1), dt.date(2000, 12, 31), dt.date(2015, 6, 1), dt.date(1960, 12, 31), None]
    df = spark.createDataFrame([(d,) for d in dobs], "dob date")
    got = [r[0] for r in df.select(age_group("dob", dt.date(2025, 1, 1))).collect()]
    assert got == ["18-24", "25-34", "18-24", "65+", "Unknown"]


def test_security_mapping(spark):
    df = spark.createDataFrame([("VOD.L",), ("AAPL",), ("BNP.PA",)], "t string")
    got = df.select(security_name("t"), security_sector("t"), security_exchange("t"), trading_currency("t")).collect()
    assert tuple(got[0]) == ("VOD.L", "Other", "LSE", "GBP")
    assert tuple(got[1]) == ("Apple Inc.", "Technology", "NYSE/NASDAQ", "USD")
    assert tuple(got[2]) == ("BNP Paribas SA", "Financial Services", "Euronext Paris", "EUR")


def test_surrogate_key(spark):
    df = spark.createDataFrame([("AAPL", dt.date(2020, 1, 2)), (None, None)], "t string, d date")
    got = [r[0] for r in df.select(surrogate_key("t", "d")).collect()]
    assert got[0] == hashlib.md5(b"AAPL-2020-01-02").hexdigest()
    assert got[1] == hashlib.md5(b"_null_-_null_").hexdigest()
    one = spark.createDataFrame([(None,)], "t string").select(surrogate_key("t")).first()[0]
    assert one == hashlib.md5(b"_null_").hexdigest()


def test_safe_divide(spark):
    df = spark.createDataFrame([(1, 3), (-1, 128), (1, 0), (1, None)], "n int, d int")
    assert [r[0] for r in df.select(safe_divide("n", "d")).collect()] == [0.333333, -0.007813, None, None]


def test_cents_to_dollars(spark):
    df = spark.createDataFrame([(12345,), (-5,)], "c long")
    assert [r[0] for r in df.select(cents_to_dollars("c")).collect()] == [Decimal("123.45"), Decimal("-0.05")]


def test_fetch_windows(spark):
    starts = spark.createDataFrame([(dt.date(2020, 1, 1),), (dt.date(2022, 1, 2),), (dt.date(2022, 5, 1),)], "s date")
    got = sorted(tuple(r) for r in fetch_windows(starts, "s", dt.date(2022, 1, 2)).collect())
    assert got == [
        (dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
        (dt.date(2021, 1, 1), dt.date(2022, 1, 1)),
    ]
