"""Data tests: each returns the failing rows (an empty result passes).

These are the building blocks of the quality suite. Counting variants used by
the suite compute all column tests of one table in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """One row per (row, column) where the column is NULL: ``column_name`` plus ``id_cols``.

    One scan: each row emits the names of its NULL columns, then explodes."""
    null_names = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return (
        df.select(F.explode(null_names).alias("column_name"), *id_cols)
        .select("column_name", *id_cols)
    )


def check_unique(df: DataFrame, columns: Sequence[str], count_col: str = "n") -> DataFrame:
    """Combinations of ``columns`` (all non-NULL) seen more than once, with counts."""
    non_null = df
    for c in columns:
        non_null = non_null.where(F.col(c).isNotNull())
    return non_null.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.cast("string").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent, with row counts.

    The child is first reduced to its distinct keys (a partial aggregation),
    so the anti join moves one row per key, not one per fact row."""
    keys = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_column).alias("key_value")).distinct()
    return keys.join(parents, "key_value", "left_anti")


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false (NULL outcomes are not failures)."""
    return df.where(~predicate)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``<column>`` = number of NULLs, for every column, in one scan."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
