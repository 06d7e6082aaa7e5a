"""High-water marks, resume dates, fetch windows and schema evolution."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finmart.functions.calendar import date_literal, timestamp_literal


def high_water_mark(target: DataFrame | None, column: str):
    """The greatest ``column`` in ``target``; None for a missing or empty target.

    A single global MAX: Parquet footers can answer it without a full scan
    when aggregate pushdown is on."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def high_water_filter(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows with ``column`` strictly greater than ``mark``; every row when
    ``mark`` is None (first run or empty target)."""
    if mark is None:
        return df
    lit = timestamp_literal(mark) if isinstance(mark, dt.datetime) else (
        date_literal(mark) if isinstance(mark, dt.date) else F.lit(mark)
    )
    return df.where(F.col(column) > lit)


def resume_date_per_key(
    loaded: DataFrame,
    key: str,
    date_col: str,
    requested: DataFrame,
    default: dt.date,
) -> DataFrame:
    """Per requested key: the day after its latest loaded date, else ``default``.

    ``requested`` has one column named ``key``. The loaded side is reduced to
    one row per key before the join."""
    latest = loaded.groupBy(key).agg(F.max(date_col).alias("__latest"))
    joined = requested.join(latest, key, "left")
    return joined.select(
        key, F.coalesce(F.date_add("__latest", 1), date_literal(default)).alias("resume_date")
    )


def resume_date_global(loaded: DataFrame, date_col: str, default: dt.date, run_date: dt.date) -> DataFrame:
    """One row: resume_date (day after the latest date, else ``default``),
    run_date, and has_work = resume_date < run_date."""
    return loaded.agg(F.max(date_col).alias("__latest")).select(
        F.coalesce(F.date_add("__latest", 1), date_literal(default)).alias("resume_date"),
        date_literal(run_date).alias("run_date"),
    ).withColumn("has_work", F.col("resume_date") < F.col("run_date"))


def fetch_windows(
    starts: DataFrame,
    start_col: str,
    end: dt.date | Column,
    window_days: int = 366,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Split ``[start, end]`` into windows starting every ``window_days`` days.

    Only starts before ``end`` give windows; a window ends ``window_days - 1``
    days after its start or at ``end``, whichever is first. The number of
    windows per row is bounded by the span, not by the data volume."""
    end_c = date_literal(end) if isinstance(end, dt.date) else end
    s = F.col(start_col)
    step = F.make_dt_interval(F.lit(window_days))
    exploded = starts.where(s < end_c).select(
        *keys, F.explode(F.sequence(s, end_c, step)).alias("window_start")
    )
    return exploded.where(F.col("window_start") < end_c).select(
        *keys,
        "window_start",
        F.least(F.date_add("window_start", window_days - 1), end_c).alias("window_end"),
    )


def sync_schema(target: DataFrame, schema: StructType) -> DataFrame:
    """Project stored rows onto a query's current schema: new columns are NULL,
    dropped columns go, retyped columns are cast (a value that does not fit
    becomes NULL rather than failing the load)."""
    cols = []
    for field in schema.fields:
        if field.name in target.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return target.select(*cols)


def newer_than_target(
    df: DataFrame, column: str, target: DataFrame | None, target_column: str, series: Sequence[str] = ()
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is strictly greater than the greatest
    ``target_column`` of ``target``; every row when the target is missing or
    empty. The mark is a scalar subquery evaluated inside the same job, so
    reading it costs no separate pass or driver round trip. With ``series``
    every combination of these columns has its own mark."""
    if target is None:
        return df
    if series:
        marks = target.groupBy(*[F.col(c).alias(f"__{c}") for c in series]).agg(F.max(target_column).alias("__mark"))
        joined = df.join(marks, reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in series]), "left")
        return joined.where(F.col("__mark").isNull() | (F.col(column) > F.col("__mark"))).select(*df.columns)
    mark = target.agg(F.max(target_column)).scalar()
    return df.where(F.when(mark.isNull(), F.lit(True)).otherwise(F.col(column) > mark))
