"""The daily job: load, stage, snapshot, model, test, reconcile, summarize.

Loads run first; when one fails, the run stops before transformation.
Data-test failures are collected and reported after every table and the
summary are written; reconciliation failures are warnings only. When a model
fails, the run still counts its tables and writes the summary. Every run adds its tasks to a
log, also one that stops early. Re-running with no new input rewrites identical tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators.lookup import attach_one_row
from finmart.plans import checks, dimensions, history, incremental_facts, ingest, quality_suite, staging
from finmart.plans.run_log import LOADS, MODELS, RunLog
from finmart.storage import TableStore

COMPLETED = "COMPLETED"
COMPLETED_WITH_WARNINGS = "COMPLETED WITH WARNINGS"
SUMMARY_TABLE = "run_summary"
TEST_RESULTS_TABLE = "test_results"
RECONCILE_TABLE = "reconcile_results"


COUNTED_TABLES = [
    "raw_transactions", "raw_prices", "raw_rates",
    "stg_transactions", "stg_market_prices", "stg_exchange_rates",
    "dim_dates", "dim_currencies", "dim_customers", "dim_merchants", "dim_securities",
    "fact_transactions", "fact_daily_prices", "fact_exchange_rates",
]


class LoadError(RuntimeError):
    """A load failed, so nothing was built from it."""


@dataclass
class DailyRunResult:
    """What a run stored. ``tests`` is None when a model failed; ``error`` is the first failed task's."""

    summary: DataFrame
    tests: DataFrame | None
    reconciliation: DataFrame
    price_status: DataFrame
    rate_status: DataFrame
    error: Exception | None = None

    def raise_for_failures(self) -> None:
        """Raise the failed model's error, or one that names the failed tests."""
        if self.error is not None:
            raise self.error
        quality_suite.raise_for_failures(self.tests)


def _stage(store: TableStore) -> None:
    # Staging is written once; everything downstream reads the written rows.
    store.write("stg_transactions", staging.stage_transactions(store.read(ingest.RAW_TRANSACTIONS_TABLE)))
    store.write("stg_market_prices", staging.stage_market_prices(store.read(ingest.RAW_PRICES_TABLE)))
    store.write("stg_exchange_rates", staging.stage_exchange_rates(store.read(ingest.RAW_RATES_TABLE)))


def _build_marts(store: TableStore, currency_codes: DataFrame, as_of: dt.date) -> None:
    """Write dimensions and facts from the stored staging and raw tables."""
    spark, stg_txn, stg_prices = store.spark, store.read("stg_transactions"), store.read("stg_market_prices")
    dims = {
        "dim_dates": dimensions.dim_dates(spark),
        "dim_currencies": dimensions.dim_currencies(spark, currency_codes),
        "dim_customers": dimensions.dim_customers(spark, stg_txn, as_of),
        "dim_merchants": dimensions.dim_merchants(spark, stg_txn),
        "dim_securities": dimensions.dim_securities(spark, stg_prices),
    }
    for name, df in dims.items():
        store.write(name, df)

    incremental_facts.transactions_run(spark, store, store.read(ingest.RAW_TRANSACTIONS_TABLE), currency_codes)
    incremental_facts.prices_run_staged(spark, store, stg_prices, currency_codes)
    incremental_facts.rates_run(spark, store, store.read(ingest.RAW_RATES_TABLE), currency_codes)


def _changed_rows(before: DataFrame | None, after: DataFrame) -> int:
    """Rows of a table that a load added or changed."""
    return (after if before is None else after.exceptAll(before)).count()


def _load(
    store: TableStore, log: RunLog, landed_lines: DataFrame, price_bars: DataFrame, payloads: DataFrame, run_ts: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Load the three sources, each whatever becomes of the others; return the status tables of prices and rates."""

    def transactions() -> None:
        log.rows_loaded["ingest_transactions"] = ingest.reload_transactions(store, landed_lines, run_ts).rows_loaded

    def series(task: str, table: str, load) -> DataFrame:
        before = store.read_or_none(table)
        after, status = load()
        log.rows_loaded[task] = _changed_rows(before, after)
        return status

    log.run("ingest_transactions", transactions)
    load_prices, load_rates = partial(ingest.ingest_prices, store, price_bars), partial(ingest.ingest_rates, store, payloads)
    price_status = log.run("ingest_prices", partial(series, "ingest_prices", ingest.RAW_PRICES_TABLE, load_prices))
    rate_status = log.run("ingest_rates", partial(series, "ingest_rates", ingest.RAW_RATES_TABLE, load_rates))
    if log.failed(*LOADS):
        log.store(store)
        raise LoadError(f"a load failed: {log.error}") from log.error
    return price_status, rate_status


def daily_full_run(
    spark: SparkSession,
    store: TableStore,
    landed_lines: DataFrame,
    price_bars: DataFrame,
    payloads: DataFrame,
    currency_codes: DataFrame,
    run_ts: dt.datetime = ingest.DEFAULT_LOAD_TIME,
    initial_rates: DataFrame | None = None,
    as_of: dt.date = dimensions.DEFAULT_AS_OF,
) -> DailyRunResult:
    """Load, build, test, reconcile and summarise.

    A failed load raises ``LoadError`` before anything is built. A failed model or test doesn't: the summary's
    ``run_failed`` tells of it, and ``raise_for_failures`` of the result raises it. Outcome and
    duration of every task are added to the stored run log."""
    if not store.exists(ingest.RAW_RATES_TABLE):
        if initial_rates is None:
            raise ValueError("the raw rate table does not exist; pass initial_rates")
        store.write(ingest.RAW_RATES_TABLE, initial_rates)
    log = RunLog()
    price_status, rate_status = _load(store, log, landed_lines, price_bars, payloads, run_ts)

    models = {
        "staging": lambda: _stage(store),
        "snapshot": lambda: history.snapshot_run(store, store.read("stg_transactions"), run_ts),
        "marts": lambda: _build_marts(store, currency_codes, as_of),
    }
    for name in MODELS:
        if not log.failed():
            log.run(name, models[name])

    tables = {name: partial(store.read, name) for name in COUNTED_TABLES}
    suite_tables = {
        **tables,
        "currency_codes": lambda: currency_codes,
        "snap_customers": partial(store.read, history.SNAP_CUSTOMERS_TABLE),
    }
    tests = None
    if not log.failed():
        tests = log.run("tests", lambda: store.write(TEST_RESULTS_TABLE, quality_suite.run_suite(suite_tables, persist=False)))
        if tests is not None and not tests.where("NOT passed").isEmpty():
            log.fail("tests")

    def validate() -> tuple[DataFrame, DataFrame]:
        counts = checks.layer_row_counts(spark, tables)
        recon = store.write(RECONCILE_TABLE, checks.reconcile_counts(spark, counts))
        warned = recon.agg(F.max(F.when(~F.col("passed"), 1).otherwise(0)).alias("w"))
        ended = F.when(F.col("w") == 1, F.lit(COMPLETED_WITH_WARNINGS)).otherwise(F.lit(COMPLETED))
        summary = attach_one_row(counts, warned).select(
            "table_name",
            "row_count",
            ended.alias("run_status"),
            F.lit(log.failed()).alias("run_failed"),
            F.lit(log.elapsed()).alias("duration_seconds"),
        )
        return store.write(SUMMARY_TABLE, summary), recon

    validated = log.run("validation", validate)
    log.store(store)
    if validated is None:
        raise log.error
    summary, recon = validated
    return DailyRunResult(summary, tests, recon, price_status, rate_status, log.error)
