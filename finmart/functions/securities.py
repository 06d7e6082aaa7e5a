"""Security reference data: names, sectors, exchanges and trading currencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse's known securities: ticker -> (security name, sector).
KNOWN_SECURITIES = {
    "AAPL": ("Apple Inc.", "Technology"),
    "MSFT": ("Microsoft Corporation", "Technology"),
    "JPM": ("JPMorgan Chase & Co.", "Financial Services"),
    "GS": ("Goldman Sachs Group Inc.", "Financial Services"),
    "HSBA.L": ("HSBC Holdings plc", "Financial Services"),
    "BNP.PA": ("BNP Paribas SA", "Financial Services"),
    "SAP.DE": ("SAP SE", "Technology"),
    "NOVN.SW": ("Novartis AG", "Healthcare"),
}
DEFAULT_SECTOR = "Other"

# Ticker suffix -> (exchange, trading currency); anything else trades in the US.
SUFFIX_MARKETS = [
    (".L", "LSE", "GBP"),
    (".PA", "Euronext Paris", "EUR"),
    (".DE", "XETRA", "EUR"),
    (".SW", "SIX", "CHF"),
]
DEFAULT_EXCHANGE = "NYSE/NASDAQ"
DEFAULT_CURRENCY = "USD"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _mapped(c: Column, index: int) -> Column:
    pairs = []
    for ticker, values in KNOWN_SECURITIES.items():
        pairs += [F.lit(ticker), F.lit(values[index])]
    return F.try_element_at(F.create_map(*pairs), c)


def security_name(ticker: str | Column) -> Column:
    t = _col(ticker)
    return F.coalesce(_mapped(t, 0), t)


def security_sector(ticker: str | Column) -> Column:
    return F.coalesce(_mapped(_col(ticker), 1), F.lit(DEFAULT_SECTOR))


def _by_suffix(ticker: Column, index: int, default: str) -> Column:
    expr = None
    for suffix, exchange, currency in SUFFIX_MARKETS:
        value = F.lit(exchange if index == 0 else currency)
        cond = ticker.endswith(suffix)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(default))


def security_exchange(ticker: str | Column) -> Column:
    return _by_suffix(_col(ticker), 0, DEFAULT_EXCHANGE)


def trading_currency(ticker: str | Column) -> Column:
    return _by_suffix(_col(ticker), 1, DEFAULT_CURRENCY)
