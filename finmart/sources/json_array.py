"""Files that hold one top-level JSON array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def json_array_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One row per element of the top-level array in each file under ``path``.

    Multi-line mode is required for an array document; each file is parsed
    by one task, so deliveries should be split into many files."""
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)
