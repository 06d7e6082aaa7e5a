"""Top-1 per key.

``row_number() = 1`` over a key is planned with a per-partition group limit
before the shuffle, so a hot key sends at most one row per input partition to
its reducer instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dedup_latest(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys`` (NULL keys form one group): the first by ``order``.

    ``order`` holds sort expressions such as ``F.col("ts").desc_nulls_last()``;
    give enough terms to make the winner deterministic.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def most_frequent_per_key(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    count_col: str = "__n",
) -> DataFrame:
    """Per ``key``, the most frequent combination of ``attributes``.

    Counting is a partial (map-side) aggregation; ties go to the attributes in
    ascending order with NULLs last. Returns ``key`` plus ``attributes``.
    """
    counted = df.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias(count_col))
    order = [F.col(count_col).desc()] + [F.col(a).asc_nulls_last() for a in attributes]
    return dedup_latest(counted, [key], order).drop(count_col)
