"""Ratios and money helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: str | Column, denominator: str | Column, precision: int = 6) -> Column:
    """Floating division rounded to ``precision`` places; NULL when the
    denominator is NULL or zero."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.round(F.try_divide(n, d), precision)


def rate_or_null(count: str | Column, total: str | Column, precision: int = 6) -> Column:
    """``round(count / total, precision)`` as double, exact decimal rounding
    before the conversion; NULL when ``total`` is 0 or NULL."""
    n = _col(count).cast("decimal(20,0)")
    d = _col(total).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), precision).cast("double")


def cents_to_dollars(c: str | Column) -> Column:
    """Integer cents to a dollar amount with two decimals."""
    return F.round(_col(c).cast("decimal(18,2)") / F.lit(100), 2).cast("decimal(18,2)")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL (a plain cast of NaN to decimal would fail)."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
