"""Intermediate results written once and read back, so that a lost executor costs no earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finmart.session import new_workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return it read back."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
