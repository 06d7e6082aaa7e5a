"""Reading stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the warehouse, as its loaders receive them.
RAW_TABLES = (
    "card_txns",
    "card_txn_files",
    "price_bars",
    "fx_rates",
    "fx_payloads",
    "currency_codes",
    "wh_pools",
    "wh_metering",
    "query_log",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
