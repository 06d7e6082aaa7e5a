"""Staging models: typed, cleaned copies of the raw tables.

* ``stage_transactions`` also keeps the most recently loaded version of each
  transaction number.
* ``stage_market_prices`` and ``stage_exchange_rates`` keep every row; the
  facts deduplicate them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.numeric import nan_to_null
from finmart.functions.text import clean_lower, clean_text, clean_upper, strip_prefix
from finmart.operators.dedup import dedup_latest
from finmart.schemas import STG_EXCHANGE_RATES, STG_MARKET_PRICES, STG_TRANSACTIONS, names
from finmart.sources.prices import ohlcv_normalize

_RAW_AMT = "__raw_amt"
# What decides between versions with the same load, purchase time and raw amount.
VERSION_TIES = [c for c in names(STG_TRANSACTIONS) if c not in ("trans_num", "transaction_at", "_source_loaded_at")]


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning of raw card transactions, without deduplication.

    Carries the raw amount in ``__raw_amt`` for the dedup tie-break.
    """
    return raw.select(
        F.col("trans_num"),
        F.col("trans_date_trans_time").alias("transaction_at"),
        F.to_date(F.col("trans_date_trans_time")).alias("transaction_date"),
        F.col("amt").cast("decimal(10,2)").alias("transaction_amount"),
        F.col("cc_num").alias("card_number"),
        strip_prefix("merchant").alias("merchant_name"),
        clean_lower("category").alias("category"),
        clean_text("first").alias("first_name"),
        clean_text("last").alias("last_name"),
        clean_upper("gender").alias("gender"),
        clean_text("street").alias("street"),
        clean_text("city").alias("city"),
        clean_upper("state").alias("state"),
        clean_text("zip").alias("zip_code"),
        F.col("lat").alias("latitude"),
        F.col("long").alias("longitude"),
        F.col("city_pop"),
        clean_text("job").alias("job"),
        F.col("dob").alias("date_of_birth"),
        F.col("merch_lat").alias("merchant_latitude"),
        F.col("merch_long").alias("merchant_longitude"),
        F.col("is_fraud"),
        F.col("_loaded_at").alias("_source_loaded_at"),
        F.col("amt").alias(_RAW_AMT),
    )


def transaction_version_order() -> list:
    """Which version of a transaction number wins: latest load, then later
    purchase time, then larger raw amount, then the remaining columns
    ascending in output order; NULLs last throughout."""
    return [
        F.col("_source_loaded_at").desc_nulls_last(),
        F.col("transaction_at").desc_nulls_last(),
        F.col(_RAW_AMT).desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in VERSION_TIES],
    ]


def stage_transactions(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The kept version of each transaction number, or only some ``columns`` of it.

    Versions are told apart up to the last of ``columns``: those that tie there agree on all of them, so
    the columns behind it aren't shuffled."""
    cleaned = clean_transactions(raw)
    order = transaction_version_order()
    if columns is not None:
        ranked = ["_source_loaded_at", "transaction_at", _RAW_AMT, *VERSION_TIES]
        order = order[: 1 + max([ranked.index(c) for c in columns if c != "trans_num"], default=0)]
    latest = dedup_latest(cleaned, ["trans_num"], order)
    return latest.select(*(columns or names(STG_TRANSACTIONS)))


def stage_market_prices(raw_prices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw price rows (``ticker, date, open, high, low, close, adj_close,
    volume, _loaded_at``) to typed staging rows. ``keep`` passes extra columns."""
    def price(c: str):
        return nan_to_null(c).cast("decimal(12,4)")

    return raw_prices.select(
        clean_upper("ticker").alias("ticker_symbol"),
        F.col("date").cast("date").alias("price_date"),
        price("open").alias("open_price"),
        price("high").alias("high_price"),
        price("low").alias("low_price"),
        price("close").alias("close_price"),
        price("adj_close").alias("adjusted_close_price"),
        F.col("volume").cast("bigint").alias("volume"),
        F.col("_loaded_at").alias("_source_loaded_at"),
        *[F.col(c) for c in keep],
    )


def stage_price_bars(bars: DataFrame, keep_fetch_id: bool = False) -> DataFrame:
    """Fetched bars straight to staging: normalize, stamp with the fetch time."""
    keep = ("fetch_id",) if keep_fetch_id else ()
    raw = ohlcv_normalize(bars, keep=("fetched_at", *keep)).withColumnRenamed("fetched_at", "_loaded_at")
    staged = stage_market_prices(raw, keep=keep)
    return staged.select(*names(STG_MARKET_PRICES), *keep)


def stage_exchange_rates(raw_rates: DataFrame) -> DataFrame:
    return raw_rates.select(
        clean_upper("base_currency").alias("base_currency"),
        clean_upper("target_currency").alias("target_currency"),
        F.col("date").alias("rate_date"),
        nan_to_null("rate").cast("decimal(12,6)").alias("exchange_rate"),
        F.col("_loaded_at").alias("_source_loaded_at"),
    ).select(*names(STG_EXCHANGE_RATES))
