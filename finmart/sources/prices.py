"""Fetched daily price bars to the raw price layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.numeric import nan_to_null

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")


def bar_local_date(bar_time: str = "bar_time"):
    """The calendar date written in a bar time such as ``2020-01-02`` or
    ``2020-01-02 00:00:00+09:00``: its first ten characters. Going through a
    zoned timestamp would move the bar to another day."""
    return F.try_to_date(F.substring(F.col(bar_time), 1, 10), "yyyy-MM-dd")


def ohlcv_normalize(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """ticker, local bar date, five prices (NaN -> NULL) and volume.

    ``keep`` passes extra source columns through (e.g. ``fetch_id``)."""
    return bars.select(
        F.col("ticker"),
        bar_local_date().alias("date"),
        *[nan_to_null(f).cast("double").alias(f) for f in PRICE_FIELDS],
        F.col("volume").cast("bigint").alias("volume"),
        *[F.col(c) for c in keep],
    )
