"""Published catalog: staging views equal the staging models; comments kept."""

from __future__ import annotations

import pytest

from finmart import jobs
from finmart.plans.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["odd"])
def test_published_layers(spark, scale):
    root = data_root(scale)
    catalog = {(r.namespace, r.table_name): r for r in jobs.materialize_layers(spark, root).collect()}
    assert len(catalog) == 11
    w = Warehouse(spark, root)
    for name in ("stg_transactions", "stg_market_prices", "stg_exchange_rates"):
        assert catalog[("finmart_staging", name)].table_type == "VIEW"
        view = spark.table(f"finmart_staging.{name}")
        assert view.columns == w.model(name).columns
        assert_same_rows(view.collect(), w.model(name).collect(), name)
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE finmart_marts.fact_transactions").collect()}
    assert described["transaction_amount"] == "Amount in USD."
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED finmart_marts.fact_transactions").collect()}
    assert detail["Comment"].startswith("One row per transaction")
    assert spark.table("finmart_marts.dim_dates").count() == 2922


def test_publishing_again_follows_the_new_folder(spark):
    jobs.materialize_layers(spark, data_root("sf0.001"))
    jobs.materialize_layers(spark, data_root("odd"))
    w = Warehouse(spark, data_root("odd"))
    assert spark.table("finmart_staging.stg_exchange_rates").count() == w.stg_exchange_rates.count()
