"""Type-2 history (slowly changing dimension) with a check strategy.

A version is open while ``valid_to`` is NULL. Each run compares the open
versions with the source, one row per key:

* a key new to the history (or returning after a close) opens a version;
* a change in any checked column (NULL equal to NULL) closes the open
  version at the run time and opens a new one;
* an open key absent from the source is closed (hard delete);
* other changes are ignored.

Intervals are half-open ``[valid_from, valid_to)`` and all versions opened or
closed by one run share its timestamp, so rerunning with the same time and
source changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.calendar import timestamp_literal
from finmart.functions.keys import surrogate_key

META = ["scd_id", "updated_at", "valid_from", "valid_to"]


class EmptySnapshotSource(ValueError):
    """An empty source would close every open version; refuse it."""


def _opened(source: DataFrame, key: str, columns: Sequence[str], run_ts: dt.datetime) -> DataFrame:
    t = timestamp_literal(run_ts)
    return source.select(
        *columns,
        surrogate_key(F.col(key), t).alias("scd_id"),
        t.alias("updated_at"),
        t.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def scd2_apply(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: dt.datetime,
    allow_empty_source: bool = False,
) -> DataFrame:
    """The history after one run. ``source`` is unique on ``key`` (non-NULL)
    and carries the history's attribute columns."""
    columns = list(source.columns)
    if not allow_empty_source and source.isEmpty():
        raise EmptySnapshotSource("snapshot source is empty; refusing to close every version")
    if history is None:
        return _opened(source, key, columns, run_ts)

    t = timestamp_literal(run_ts)
    closed_before = history.where(F.col("valid_to").isNotNull())
    current = history.where(F.col("valid_to").isNull())
    src = source.select(*[F.col(c).alias(f"__s_{c}") for c in columns], F.lit(True).alias("__in_src"))
    j = current.join(src, current[key] == src[f"__s_{key}"], "full_outer")

    in_hist = F.col(key).isNotNull()
    in_src = F.col("__in_src").isNotNull()
    changed = None
    for c in check_cols:
        diff = ~F.col(c).eqNullSafe(F.col(f"__s_{c}"))
        changed = diff if changed is None else changed | diff
    hist_cols = [*columns, *META]

    # Open versions that stay open, and those this run closes.
    keep_open = j.where(in_hist & in_src & ~changed).select(*hist_cols)
    close_now = j.where(in_hist & (~in_src | changed)).select(
        *[c for c in hist_cols if c != "valid_to"], t.alias("valid_to")
    ).select(*hist_cols)
    # New versions: keys new to the open set, or with a checked change.
    new_rows = j.where(in_src & (~in_hist | changed)).select(*[F.col(f"__s_{c}").alias(c) for c in columns])
    opened = _opened(new_rows, key, columns, run_ts)
    return closed_before.select(*hist_cols).unionByName(keep_open).unionByName(close_now).unionByName(opened)


def point_in_time(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    at_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Attach the version of ``key`` in force at ``at_col``
    (``valid_from <= at < valid_to``, open versions unbounded). Facts without
    a matching version keep NULL attributes.

    An equi-join on the key with an interval condition: a key has few
    versions, so no pairs beyond (fact row, its key's versions) are formed."""
    h = history.select(
        F.col(key).alias("__hk"), *[F.col(a).alias(f"__h_{a}") for a in attributes], F.col("valid_from").alias("__vf"),
        F.col("valid_to").alias("__vt"),
    )
    cond = (
        (facts[key] == h["__hk"])
        & (h["__vf"] <= facts[at_col])
        & (h["__vt"].isNull() | (facts[at_col] < h["__vt"]))
    )
    joined = facts.join(h, cond, "left")
    return joined.select(
        *facts.columns, *[F.col(f"__h_{a}").alias(a) for a in attributes], F.col("__vf").alias("valid_from")
    )
