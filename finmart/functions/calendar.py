"""Calendar attributes and age bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(d: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(d))


def is_weekend(d: str | Column) -> Column:
    return day_of_week(d).isin(5, 6)


def age_in_years(dob: str | Column, as_of: dt.date) -> Column:
    """Difference of calendar years, as a warehouse DATEDIFF(year, ...) counts."""
    return F.lit(as_of.year) - F.year(_col(dob))


# Age bands: upper bounds (exclusive) and their labels, youngest first.
AGE_BANDS = [(25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
AGE_BAND_OLDEST = "65+"
AGE_BAND_UNKNOWN = "Unknown"


def age_group(dob: str | Column, as_of: dt.date) -> Column:
    years = age_in_years(dob, as_of)
    expr = F.when(_col(dob).isNull(), F.lit(AGE_BAND_UNKNOWN))
    for upper, label in AGE_BANDS:
        expr = expr.when(years < upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_OLDEST))


def timestamp_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session and machine time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
