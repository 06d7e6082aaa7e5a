"""Text cleaning. ``trim`` removes spaces only, which is what the staging rules ask."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Merchant names in the card feed carry a marketing prefix: 'fraud', any one
# character, then the name. The match ignores case and runs on the untrimmed
# value, so a leading space defeats it.
MERCHANT_PREFIX_PATTERN = "fraud_%"
MERCHANT_PREFIX_LENGTH = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    return F.trim(_col(c))


def clean_upper(c: str | Column) -> Column:
    return F.upper(F.trim(_col(c)))


def clean_lower(c: str | Column) -> Column:
    return F.lower(F.trim(_col(c)))


def strip_prefix(
    c: str | Column,
    pattern: str = MERCHANT_PREFIX_PATTERN,
    length: int = MERCHANT_PREFIX_LENGTH,
) -> Column:
    """Drop ``length`` leading characters when the raw value matches ``pattern``
    (SQL ILIKE), then trim."""
    c = _col(c)
    stripped = F.substring(c, length + 1, 2147483647)
    return F.when(c.ilike(pattern), F.trim(stripped)).otherwise(F.trim(c))


def concat_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space, last name; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
