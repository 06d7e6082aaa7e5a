"""Dimension lookups and default members."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.keys import UNKNOWN_KEY


def dimension_lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    key_col: str,
    out_col: str,
    broadcast: bool = False,
) -> DataFrame:
    """Left equi-join ``fact`` to ``dim`` (fact column -> dim column) and add
    ``out_col`` = the dimension key, or the unknown key when nothing matches.

    The default member (key '-1') never matches. ``broadcast`` is for
    dimensions whose size is bounded by construction (currency codes, calendar
    days); others are left to the adaptive planner, which broadcasts them only
    when their measured size is small.
    """
    dim_cols = list(on.values())
    side = dim.where(F.col(key_col) != F.lit(UNKNOWN_KEY)).select(
        *[F.col(c).alias(f"__lk_{i}") for i, c in enumerate(dim_cols)], F.col(key_col).alias(f"__lk_key_{out_col}")
    )
    if broadcast:
        side = F.broadcast(side)
    cond = None
    for i, fact_col in enumerate(on.keys()):
        c = fact[fact_col] == side[f"__lk_{i}"]
        cond = c if cond is None else cond & c
    joined = fact.join(side, cond, "left")
    return joined.withColumn(out_col, F.coalesce(F.col(f"__lk_key_{out_col}"), F.lit(UNKNOWN_KEY))).drop(
        f"__lk_key_{out_col}", *[f"__lk_{i}" for i in range(len(dim_cols))]
    )


def append_default_member(spark: SparkSession, dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Union a single default row (columns not in ``values`` are NULL) onto ``dim``,
    cast to the dimension's schema."""
    row = spark.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return dim.unionByName(row)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` -- a global aggregate, one row by
    construction -- to every row of ``df`` as scalar subqueries: each value
    is computed once and read as a constant, with no join and no pairing of
    rows."""
    out = df
    for c in one_row.columns:
        out = out.withColumn(c, one_row.select(c).scalar())
    return out


def conform(df: DataFrame, layout: Sequence[tuple[str, str]], stamp: Mapping[str, object] | None = None) -> DataFrame:
    """Fit ``df`` to a fixed ``(column, type)`` layout: columns in layout
    order, cast to their types (a value that does not fit becomes NULL),
    missing columns as typed NULLs, extra columns dropped; ``stamp`` sets
    columns to constants (e.g. the load time)."""
    stamp = stamp or {}
    cols = []
    for name, spark_type in layout:
        if name in stamp:
            value = stamp[name]
            if isinstance(value, (dt.date, dt.datetime)):
                # ISO text avoids any session or machine time-zone shift.
                value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
            cols.append(F.lit(value).cast(spark_type).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).try_cast(spark_type).alias(name))
        else:
            cols.append(F.lit(None).cast(spark_type).alias(name))
    return df.select(*cols)
