"""Seeds: small reference tables kept with the code as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CURRENCY_SEED_SCHEMA = "currency_code string, currency_name string, region string"


def read_seed(spark: SparkSession, path: str, schema: str = CURRENCY_SEED_SCHEMA) -> DataFrame:
    """Read a seed CSV (header row, comma separated) with its declared types;
    values that do not fit the declared type fail the read."""
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)
