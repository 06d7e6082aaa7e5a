"""A full build of the warehouse from a folder of raw tables.

Everything is lazy: each property is a DataFrame plan, and a report that uses
only the transaction fact never touches the price or rate tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from finmart.plans import dimensions, facts, staging
from finmart.schemas import STG_MARKET_PRICES, names
from finmart.sources.tables import read_table
from finmart.storage import TableStore


class Warehouse:
    """Staging, dimensions and facts over the raw tables in ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.date = dimensions.DEFAULT_AS_OF,
        spine: tuple[dt.date, dt.date] = (dimensions.SPINE_START, dimensions.SPINE_END),
    ) -> None:
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.spine = spine

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # staging -------------------------------------------------------------
    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.raw("card_txns"))

    @cached_property
    def stg_market_prices_with_fetch(self) -> DataFrame:
        return staging.stage_price_bars(self.raw("price_bars"), keep_fetch_id=True)

    @cached_property
    def stg_market_prices(self) -> DataFrame:
        return self.stg_market_prices_with_fetch.select(*names(STG_MARKET_PRICES))

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        return staging.stage_exchange_rates(self.raw("fx_rates"))

    # dimensions ----------------------------------------------------------
    @cached_property
    def currency_codes(self) -> DataFrame:
        return self.raw("currency_codes")

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dimensions.dim_dates(self.spark, *self.spine)

    @cached_property
    def dim_currencies(self) -> DataFrame:
        return dimensions.dim_currencies(self.spark, self.currency_codes)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.spark, self.stg_transactions, self.as_of)

    @cached_property
    def dim_merchants(self) -> DataFrame:
        return dimensions.dim_merchants(self.spark, self.stg_transactions)

    @cached_property
    def dim_securities(self) -> DataFrame:
        return dimensions.dim_securities(self.spark, self.stg_market_prices)

    # facts ---------------------------------------------------------------
    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.transactions_to_fact(self.spark, self.stg_transactions, self.currency_codes, self.spine)

    @cached_property
    def fact_daily_prices(self) -> DataFrame:
        return facts.fact_daily_prices(self.spark, self.stg_market_prices_with_fetch, self.currency_codes, self.spine)

    @cached_property
    def fact_exchange_rates(self) -> DataFrame:
        return facts.fact_exchange_rates(self.spark, self.stg_exchange_rates, self.currency_codes, self.spine)

    def model(self, name: str) -> DataFrame:
        """A model table by name (staging, dimension or fact)."""
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)


MODEL_NAMES = (
    "stg_transactions",
    "stg_market_prices",
    "stg_exchange_rates",
    "dim_dates",
    "dim_currencies",
    "dim_customers",
    "dim_merchants",
    "dim_securities",
    "fact_transactions",
    "fact_daily_prices",
    "fact_exchange_rates",
)


class StagedWarehouse(Warehouse):
    """A warehouse that writes each staging table when it is first needed; everything built on it reads the written rows."""

    def __init__(self, spark: SparkSession, root: str, store: TableStore, **kwargs) -> None:
        super().__init__(spark, root, **kwargs)
        self.store = store

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return self.store.write("stg_transactions", super().stg_transactions)

    @cached_property
    def stg_market_prices_with_fetch(self) -> DataFrame:
        return self.store.write("stg_market_prices_with_fetch", super().stg_market_prices_with_fetch)

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        return self.store.write("stg_exchange_rates", super().stg_exchange_rates)


def full_build(spark: SparkSession, root: str, store: TableStore, **kwargs) -> Warehouse:
    """Full refresh: write staging once, build every dimension and fact from
    the written staging, write them, and return a ``Warehouse`` whose models
    read the written tables (so later reports never recompute staging)."""
    built = StagedWarehouse(spark, root, store, **kwargs)
    for name in MODEL_NAMES:
        if not name.startswith("stg_"):
            built.__dict__[name] = store.write(name, getattr(built, name))
    return built
