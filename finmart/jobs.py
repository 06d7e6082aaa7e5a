"""One function per published table or report.

Each takes a SparkSession and the folder that holds the raw tables
(``<root>/<table>.parquet``) and returns a DataFrame with the table's
published columns. Parameters keep their documented defaults.

Reports and models are lazy plans. Jobs whose work is to persist state --
loads, the full-refresh transaction fact, incremental facts, the history,
the quality suite's build, the daily job, publishing -- write under a fresh
folder of the shared checkpoint root first and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators import incremental
from finmart.plans import analytics, calendar_reports, checks, cost, facts, history, incremental_facts, ingest
from finmart.plans import fraud_signals, market_reports, merchant_risk, pipeline, quarantine, reports, restatements, staging
from finmart.plans import quality_suite as quality_suite_plan
from finmart.plans.run_log import RUN_LOG_TABLE
from finmart.plans.warehouse import StagedWarehouse, Warehouse
from finmart.schemas import RAW_TRANSACTIONS, names
from finmart.session import new_workspace
from finmart.sources import csv_lines
from finmart.sources import fx as fx_source
from finmart.sources.prices import ohlcv_normalize as _ohlcv_normalize
from finmart.storage import TableStore

# Documented defaults of the parameterised jobs.
HIGH_WATER_MARK = dt.datetime(2021, 1, 6, 6, 4, 26)
RESUME_DEFAULT = dt.date(2019, 1, 1)
FX_RUN_DATE = dt.date(2021, 1, 10)
BACKFILL_END = dt.date(2023, 6, 30)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, purpose))


# staging --------------------------------------------------------------------
def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned card transactions: one row per transaction number, the most recently loaded version."""
    return Warehouse(spark, root).stg_transactions


def stg_market_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned price bars: one row per fetched bar, ticker trimmed and upper-cased, local bar date."""
    return Warehouse(spark, root).stg_market_prices


def stg_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned FX rates: one row per loaded rate, codes trimmed and upper-cased."""
    return Warehouse(spark, root).stg_exchange_rates


# dimensions -------------------------------------------------------------------
def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension 2019-01-01..2026-12-31 with calendar parts and weekend/edge/trading-day flags."""
    return Warehouse(spark, root).dim_dates


def dim_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Currency dimension from the seed with hashed keys and the unknown member."""
    return Warehouse(spark, root).dim_currencies


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: latest attributes per card, full name, age group, unknown member."""
    return Warehouse(spark, root).dim_customers


def dim_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchant dimension: most frequent (category, coordinates) per merchant, unknown member."""
    return Warehouse(spark, root).dim_merchants


def dim_securities(spark: SparkSession, root: str) -> DataFrame:
    """Security dimension: distinct tickers with name, exchange, sector and trading currency."""
    return Warehouse(spark, root).dim_securities


# facts ------------------------------------------------------------------------
def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction fact (full refresh, written): hashed key plus date, USD currency, customer and merchant keys."""
    store = _store(spark, "fact-transactions-refresh")
    return store.write("fact_transactions", Warehouse(spark, root).fact_transactions)


def fact_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily price fact (full build): latest bar per ticker and day, lookups, daily return."""
    return Warehouse(spark, root).fact_daily_prices


def fact_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily FX fact (full build): latest rate per pair and day, role-playing currency keys, rate change."""
    return Warehouse(spark, root).fact_exchange_rates


# sources ----------------------------------------------------------------------
def ohlcv_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Fetched bars in the raw price layout: ticker, local date, five prices (NaN as NULL), volume."""
    return _ohlcv_normalize(Warehouse(spark, root).raw("price_bars"))


# reports ----------------------------------------------------------------------
def drill_across_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: transaction total, mean close and mean FX rate, each aggregated on its own fact."""
    w = Warehouse(spark, root)
    return reports.drill_across_monthly(w.dim_dates, w.fact_transactions, w.fact_daily_prices, w.fact_exchange_rates)


def transaction_volume(spark: SparkSession, root: str) -> DataFrame:
    """Transaction count and amount per month."""
    return reports.transaction_volume(Warehouse(spark, root).fact_transactions, "month")


def fraud_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transaction count, amount, fraud count and fraud rate."""
    return reports.fraud_rate_trend(Warehouse(spark, root).fact_transactions)


def top_merchant_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten merchant categories with the largest transaction amounts."""
    return reports.top_merchant_categories(Warehouse(spark, root).fact_transactions, 10)


def geographic_activity(spark: SparkSession, root: str) -> DataFrame:
    """Transaction count, amount and fraud rate by cardholder state and city."""
    w = Warehouse(spark, root)
    return reports.geographic_activity(w.fact_transactions, w.dim_customers)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Transaction count, amount and fraud rate by customer age group and gender."""
    w = Warehouse(spark, root)
    return reports.customer_segments(w.fact_transactions, w.dim_customers)


def price_volume_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month: first/last close, high, low, volume and trading days."""
    return reports.price_volume_trends(Warehouse(spark, root).fact_daily_prices)


def return_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month: mean and sample standard deviation of daily returns."""
    return reports.return_volatility(Warehouse(spark, root).fact_daily_prices)


def sector_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per sector: mean return, volatility, total volume and ticker count."""
    w = Warehouse(spark, root)
    return reports.sector_comparison(w.fact_daily_prices, w.dim_securities)


def base_currency_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly USD transaction amount converted to EUR at the latest rate on or before each date."""
    w = Warehouse(spark, root)
    return reports.base_currency_revenue(w.fact_transactions, w.fact_exchange_rates)


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transaction amount per currency beside its average rate against the euro."""
    w = Warehouse(spark, root)
    return reports.currency_exposure(w.fact_transactions, w.fact_exchange_rates, w.dim_currencies)


def market_activity_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Daily card activity and fraud rate beside market returns, with their correlation."""
    w = Warehouse(spark, root)
    return reports.market_activity_overlay(w.fact_transactions, w.fact_daily_prices)


# cost -------------------------------------------------------------------------
def cost_total(spark: SparkSession, root: str) -> DataFrame:
    """Total metered credits and their cost at 3.00 per credit."""
    return cost.cost_total(Warehouse(spark, root).raw("wh_metering"))


def cost_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Credits, cost and metered intervals per compute pool, largest first."""
    return cost.cost_by_warehouse(Warehouse(spark, root).raw("wh_metering"))


def cost_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Credits per day and compute pool, newest day first."""
    return cost.cost_daily_trend(Warehouse(spark, root).raw("wh_metering"))


def cost_remaining_budget(spark: SparkSession, root: str) -> DataFrame:
    """Budget of 400.00 minus metered spend."""
    return cost.cost_remaining_budget(Warehouse(spark, root).raw("wh_metering"))


def auto_suspend_audit(spark: SparkSession, root: str) -> DataFrame:
    """Grade of each live compute pool's auto-suspend setting."""
    return cost.auto_suspend_audit(Warehouse(spark, root).raw("wh_pools"))


def slowest_queries(spark: SparkSession, root: str) -> DataFrame:
    """The twenty longest queries started in the seven days before 2021-02-01."""
    return cost.slowest_queries(Warehouse(spark, root).raw("query_log"))


# data tests -------------------------------------------------------------------
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged transactions missing a required value, one row per row and column."""
    return checks.check_not_null_staged(Warehouse(spark, root).stg_transactions)


def check_unique_trans_num(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction numbers that occur more than once, with counts."""
    return checks.check_unique_trans_num(Warehouse(spark, root).raw("card_txns"))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged gender, fraud-flag and FX-target values outside their accepted lists, with counts."""
    w = Warehouse(spark, root)
    return checks.check_accepted_values(w.stg_transactions, w.stg_exchange_rates)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact foreign keys without a parent row in their dimension, with counts."""
    return checks.check_relationships(Warehouse(spark, root))


def check_no_future_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Fact transactions dated after 2021-01-10."""
    return checks.check_no_future_transactions(Warehouse(spark, root).fact_transactions)


def check_positive_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily price fact rows whose close is missing, zero or negative."""
    return checks.check_positive_prices(Warehouse(spark, root).fact_daily_prices)


def check_positive_rates(spark: SparkSession, root: str) -> DataFrame:
    """FX fact rows whose rate is missing, zero or negative."""
    return checks.check_positive_rates(Warehouse(spark, root).fact_exchange_rates)


def check_row_count_match(spark: SparkSession, root: str) -> DataFrame:
    """One row when the transaction fact and staging row counts differ."""
    w = Warehouse(spark, root)
    return checks.check_row_count_match(w.fact_transactions, w.stg_transactions)


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Staged (ticker, date) combinations seen more than once."""
    return checks.check_unique_combination(Warehouse(spark, root).stg_market_prices)


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Staged price rows whose high is below their low."""
    return checks.check_high_not_below_low(Warehouse(spark, root).stg_market_prices)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Freshness grade (pass / warn / error) of each raw source as of 2021-01-20."""
    w = Warehouse(spark, root)
    return checks.source_freshness(w.raw("card_txns"), w.raw("price_bars"), w.raw("fx_rates"))


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the fourteen raw, staging, dimension and fact tables (-1 if unreadable)."""
    return checks.layer_row_counts(spark, checks.warehouse_tables(StagedWarehouse(spark, root, _store(spark, "counted-build"))))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staging-to-fact row-count rules for transactions, prices and rates."""
    counts = layer_row_counts(spark, root)
    return checks.reconcile_counts(spark, counts)


# ingest -----------------------------------------------------------------------
def csv_format_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every landed .csv file under the tolerant dialect, as text."""
    return csv_lines.csv_format_scan(Warehouse(spark, root).raw("card_txn_files"))


def ingest_transaction_files(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw transaction table with the parsed CSV delivery, stamped with the load time."""
    store = _store(spark, "ingest-transactions")
    return ingest.reload_transactions(store, Warehouse(spark, root).raw("card_txn_files")).table


def append_transaction_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the parsed CSV delivery to a copy of the raw transaction table."""
    w = Warehouse(spark, root)
    store = _store(spark, "append-transactions")
    store.write(ingest.RAW_TRANSACTIONS_TABLE, w.raw("card_txns").select(*names(RAW_TRANSACTIONS)))
    return ingest.append_transactions(store, w.raw("card_txn_files")).table


def fx_json_flatten(spark: SparkSession, root: str) -> DataFrame:
    """FX payloads flattened to one row per base, target and date."""
    return fx_source.fx_json_flatten(Warehouse(spark, root).raw("fx_payloads"))


def ingest_prices_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Replay every price fetch from its ticker's resume date, upserting into an empty raw price table."""
    table, _ = ingest.ingest_prices(_store(spark, "ingest-prices"), Warehouse(spark, root).raw("price_bars"))
    return table


def ingest_rates_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Load the FX payloads into a copy of the stored rates from each base's resume date, by upsert."""
    w = Warehouse(spark, root)
    store = _store(spark, "ingest-rates")
    store.write(ingest.RAW_RATES_TABLE, w.raw("fx_rates"))
    table, _ = ingest.ingest_rates(store, w.raw("fx_payloads"))
    return table


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every flattened payload row into the stored rates; the latest fetch wins."""
    w = Warehouse(spark, root)
    return ingest.upsert_all_payload_rows(w.raw("fx_rates"), w.raw("fx_payloads"))


def resume_date_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the first bar date still to fetch."""
    bars = _ohlcv_normalize(Warehouse(spark, root).raw("price_bars"))
    requested = bars.select("ticker").distinct()
    return incremental.resume_date_per_key(bars, "ticker", "date", requested, RESUME_DEFAULT)


def resume_date_global(spark: SparkSession, root: str) -> DataFrame:
    """The first FX date still to load and whether a run up to 2021-01-10 has work."""
    rates = Warehouse(spark, root).raw("fx_rates")
    return incremental.resume_date_global(rates, "date", RESUME_DEFAULT, FX_RUN_DATE)


def backfill_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each FX pair's remaining span up to 2023-06-30 split into windows of at most 366 days."""
    rates = Warehouse(spark, root).raw("fx_rates")
    keys = ["base_currency", "target_currency"]
    starts = rates.groupBy(*keys).agg(F.date_add(F.max("date"), 1).alias("start"))
    return incremental.fetch_windows(starts, "start", BACKFILL_END, 366, keys)


def high_water_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw transactions loaded strictly after 2021-01-06 06:04:26."""
    raw = Warehouse(spark, root).raw("card_txns")
    return incremental.high_water_filter(raw, "_loaded_at", HIGH_WATER_MARK)


# incremental facts and history ---------------------------------------------------
def fact_transactions_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact built load by load with a high-water mark and merges."""
    w = Warehouse(spark, root)
    store = _store(spark, "fact-transactions")
    return incremental_facts.replay_transactions(spark, store, w.raw("card_txns"), w.currency_codes)


def fact_daily_prices_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The price fact maintained fetch by fetch, recomputing returns after late bars."""
    w = Warehouse(spark, root)
    store = _store(spark, "fact-prices")
    return incremental_facts.replay_prices(spark, store, w.raw("price_bars"), w.currency_codes)


def fact_exchange_rates_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The FX fact maintained load by load, recomputing changes after late or revised rates."""
    w = Warehouse(spark, root)
    store = _store(spark, "fact-rates")
    return incremental_facts.replay_rates(spark, store, w.raw("fx_rates"), w.currency_codes)


def snap_customers(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each card's city, state, zip code and job over the daily loads."""
    store = _store(spark, "snap-customers")
    return history.replay_snapshots(store, Warehouse(spark, root).raw("card_txns"))


def scd2_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with the customer attributes in force when it was loaded."""
    w = Warehouse(spark, root)
    snaps = snap_customers(spark, root)
    columns = history.LOADED_COLUMNS
    staged = staging.stage_transactions(w.raw("card_txns"), [c for c in columns if c != "transaction_key"])
    return history.attributes_at_load(facts.transactions_to_fact(spark, staged, w.currency_codes, columns=columns), snaps)



# analytics ------------------------------------------------------------------------
def card_velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions made when their card had at least five transactions in the hour before."""
    return analytics.card_velocity(Warehouse(spark, root).stg_transactions)


def card_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each card's transactions grouped into sessions split by gaps of more than 30 minutes."""
    return analytics.card_sessions(Warehouse(spark, root).stg_transactions)


def distinct_cards_per_merchant_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cards per merchant and month."""
    return analytics.distinct_cards_per_merchant_month(Warehouse(spark, root).stg_transactions)


def amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per category."""
    return analytics.amount_quantiles(Warehouse(spark, root).stg_transactions)


def merchant_distance_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate by home-to-merchant distance band."""
    return analytics.merchant_distance_fraud(Warehouse(spark, root).stg_transactions)


def card_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Transactions at least four standard deviations from their card's mean amount."""
    return analytics.card_amount_outliers(Warehouse(spark, root).stg_transactions)


def rolling_volatility_20d(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row rolling standard deviation of daily returns per ticker."""
    return analytics.rolling_volatility(Warehouse(spark, root).fact_daily_prices)


def raw_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated raw transaction numbers with how many loads and distinct versions they span."""
    return analytics.raw_duplicate_report(Warehouse(spark, root).raw("card_txns"))


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every declared data test plus the custom checks on a full build, one row per test.

    The build is written first (staging once, models from the written
    staging, one snapshot run) and the tests read the written tables."""
    from finmart.plans.warehouse import full_build

    store = _store(spark, "suite-build")
    w = full_build(spark, root, store)
    latest = w.raw("card_txns").agg(F.max("_loaded_at")).first()[0]
    snaps = history.snapshot_run(store, w.stg_transactions, latest)
    tables = quality_suite_plan.warehouse_suite_tables(spark, w, snaps)
    return quality_suite_plan.run_suite(tables, persist=False)


def _daily_run(spark: SparkSession, root: str, store: TableStore) -> pipeline.DailyRunResult:
    w = Warehouse(spark, root)
    return pipeline.daily_full_run(
        spark,
        store,
        w.raw("card_txn_files"),
        w.raw("price_bars"),
        w.raw("fx_payloads"),
        w.currency_codes,
        initial_rates=w.raw("fx_rates"),
    )


def daily_full_run(spark: SparkSession, root: str) -> DataFrame:
    """The summary of the daily job over the landed inputs: rows per table, warnings, and whether a model or test failed."""
    summary = _daily_run(spark, root, _store(spark, "daily-run")).summary
    return summary.select("table_name", "row_count", "run_status", "run_failed")


def daily_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of a first daily run and of a second one over the same deliveries, failed runs included."""
    store = _store(spark, "logged-runs")
    for _ in range(2):
        with suppress(pipeline.LoadError):
            _daily_run(spark, root, store)
    return store.read(RUN_LOG_TABLE)


def materialize_layers(spark: SparkSession, root: str) -> DataFrame:
    """Publish raw tables, staging views and mart tables with descriptions in per-layer namespaces."""
    from finmart.plans import publish

    w = StagedWarehouse(spark, root, _store(spark, "published-staging"))
    tables = {
        n: w.model(n)
        for n in (
            "dim_dates", "dim_currencies", "dim_customers", "dim_merchants", "dim_securities",
            "fact_transactions", "fact_daily_prices", "fact_exchange_rates",
        )
    }
    return publish.publish(spark, root, tables, new_workspace(spark, "published"))


def fraud_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fraud probability of every staged transaction from a class-weighted logistic regression."""
    from finmart.plans import classifier

    store = _store(spark, "fraud-classifier")
    return classifier.train_and_score(StagedWarehouse(spark, root, store).stg_transactions, store=store).scored


def card_spend_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per card and month: spend, transactions, distinct merchants and the top merchant's share of spend."""
    return analytics.card_spend_profile(Warehouse(spark, root).stg_transactions)


# investigations -----------------------------------------------------------------
def monthly_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each month's transaction count and amount as known on every load date."""
    return restatements.monthly_restatements(Warehouse(spark, root).raw("card_txns"))


def merchant_fraud_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Merchants ranked by monthly fraud rate within their category."""
    w = Warehouse(spark, root)
    return merchant_risk.merchant_fraud_ranking(w.fact_transactions, w.dim_merchants)


def common_purchase_points(spark: SparkSession, root: str) -> DataFrame:
    """Merchants where cards were used in the 30 days before their first fraud."""
    return merchant_risk.common_purchase_points(Warehouse(spark, root).stg_transactions)


def card_activity_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Card activity and fraud per year and weekday."""
    w = Warehouse(spark, root)
    return calendar_reports.card_activity_by_weekday(w.fact_transactions, w.dim_dates)


def trading_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing trading days per ticker, told apart from market holidays."""
    w = Warehouse(spark, root)
    return calendar_reports.trading_calendar_gaps(w.fact_daily_prices, w.dim_securities)


def query_cost_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Metered credits charged to the users whose queries ran."""
    w = Warehouse(spark, root)
    return cost.query_cost_chargeback(w.raw("wh_metering"), w.raw("query_log"))


def auto_suspend_savings(spark: SparkSession, root: str) -> DataFrame:
    """Running time per live compute pool under its auto-suspend setting and under 60 seconds."""
    w = Warehouse(spark, root)
    return cost.auto_suspend_savings(w.raw("wh_pools"), w.raw("query_log"))


def fraud_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Training data for fraud models: what was known about card and merchant just before each transaction."""
    return fraud_signals.fraud_feature_table(StagedWarehouse(spark, root, _store(spark, "fraud-features")).stg_transactions)


def fraud_rule_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, precision and recall of the velocity, amount and distance rules at several thresholds."""
    return fraud_signals.fraud_rule_comparison(StagedWarehouse(spark, root, _store(spark, "fraud-rules")).stg_transactions)


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns for every pair of tickers with at least 20 common dates."""
    return market_reports.return_correlations(Warehouse(spark, root).fact_daily_prices)


def security_returns_eur(spark: SparkSession, root: str) -> DataFrame:
    """Monthly return of each security in euros, split into price and currency effect."""
    w = Warehouse(spark, root)
    return market_reports.security_returns(w.fact_daily_prices, w.fact_exchange_rates, w.dim_securities)


def quarantine_failed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows held back from the published facts, each with the tests it failed."""
    store = _store(spark, "quarantine")
    return quarantine.quarantine_failed_rows(store, StagedWarehouse(spark, root, store)).listing()
