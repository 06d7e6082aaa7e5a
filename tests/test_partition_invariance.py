"""Results do not depend on how the input is split or how many reducers run."""

from __future__ import annotations

import pytest

from finmart import jobs
from tests.conftest import data_root, normalized

JOBS = ["stg_transactions", "dim_customers", "dim_merchants", "fact_daily_prices", "fact_exchange_rates", "card_activity_sessions"]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_under_any_partitioning(spark, name):
    root = data_root("odd")
    base = normalized(getattr(jobs, name)(spark, root).collect())
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for parts, split in (("1", "128m"), ("13", "65536")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            assert normalized(getattr(jobs, name)(spark, root).collect()) == base, (name, parts, split)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_split)
