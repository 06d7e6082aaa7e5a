"""Surrogate keys.

A key is the lower-case hex MD5 of the natural key's text: parts are cast to
string (dates as yyyy-MM-dd, decimals and integers in plain digits), NULL parts
are written ``_null_`` and parts are joined with ``-``. Doubles are never hashed
because their text form is not stable across engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_KEY_TOKEN = "_null_"
UNKNOWN_KEY = "-1"


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 over the concatenated text of ``cols``."""
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(_as_column(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def coalesce_key(c: str | Column) -> Column:
    """Replace a missing foreign key with the unknown member's key."""
    return F.coalesce(_as_column(c), F.lit(UNKNOWN_KEY))


def natural_key_lookup(*cols: str | Column) -> Column:
    """Key of a dimension row found by equality on ``cols``.

    Used where the dimension is built from the same rows as the fact, so every
    non-NULL natural key has a dimension row by construction; a NULL part can
    never match an equality join and yields the unknown key.
    """
    cs = [_as_column(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(UNKNOWN_KEY)).otherwise(surrogate_key(*cs))
