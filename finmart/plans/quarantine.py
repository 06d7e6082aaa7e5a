"""Keeps fact rows that fail a data test out of the published facts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.calendar import date_literal
from finmart.plans import checks
from finmart.plans.quality_suite import DECLARED_TESTS
from finmart.plans.warehouse import Warehouse
from finmart.storage import TableStore

ROW_KEYS = {"fact_transactions": "transaction_key", "fact_daily_prices": "price_key", "fact_exchange_rates": "rate_key"}
FAILED = "failed_tests"


@dataclass
class Quarantine:
    """The stored facts: ``clean`` rows, and ``held`` ones with all their columns and the names of the tests they failed."""

    clean: dict[str, DataFrame]
    held: dict[str, DataFrame]

    def listing(self) -> DataFrame:
        """One row per held row and test."""
        return reduce(
            DataFrame.unionByName,
            [
                rows.select(F.lit(name).alias("table_name"), F.col(ROW_KEYS[name]).alias("row_key"), F.explode(FAILED).alias("test_name"))
                for name, rows in self.held.items()
            ],
        )


def with_failed_tests(store: TableStore, w: Warehouse, name: str, as_of: dt.date = checks.DEFAULT_CHECK_AS_OF) -> DataFrame:
    """A fact's rows with the names of the row tests that each one fails.

    Foreign keys are reduced to distinct values before they are compared with their dimension. Keys without
    a parent are written first: their size is then known, and the fact isn't shuffled to meet a few of them."""
    fact, spec = w.model(name), DECLARED_TESTS[name]
    tests = {f"not_null__{name}__{c}": F.col(c).isNull() for c in spec["not_null"]}
    tests |= {f"accepted_values__{name}__{c}": ~F.col(c).isin(values) for c, values in spec.get("accepted_values", {}).items()}
    marked = fact
    for c, (parent, key) in spec["relationships"].items():
        parents = w.model(parent).select(F.col(key).alias(f"__{c}"))
        orphans = fact.select(F.col(c).alias(f"__{c}")).where(F.col(f"__{c}").isNotNull()).distinct().join(parents, f"__{c}", "left_anti")
        orphans = store.write(f"{name}_{c}_orphans", orphans)
        marked = marked.join(orphans, F.col(c) == F.col(f"__{c}"), "left")
        tests[f"relationships__{name}__{c}"] = F.col(f"__{c}").isNotNull()
    if name == "fact_transactions":
        tests["check_no_future_transactions"] = F.col("transaction_date") > date_literal(as_of)
    elif name == "fact_daily_prices":
        tests["check_positive_prices"] = F.col("close_price").isNull() | (F.col("close_price") <= 0)
    else:
        tests["check_positive_rates"] = F.col("exchange_rate").isNull() | (F.col("exchange_rate") <= 0)
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(test)) for test, fails in tests.items()]))
    return marked.select(*fact.columns, failed.alias(FAILED))


def quarantine_failed_rows(store: TableStore, w: Warehouse) -> Quarantine:
    """Write each fact in two tables: ``<fact>`` without the rows that fail a test, and ``<fact>_quarantine`` with them.

    Values of clean rows stay as they are: returns and rate changes aren't computed anew."""
    clean, held = {}, {}
    for name in ROW_KEYS:
        tested = store.write(f"{name}_tested", with_failed_tests(store, w, name))
        clean[name] = store.write(name, tested.where(F.size(FAILED) == 0).drop(FAILED))
        held[name] = store.write(f"{name}_quarantine", tested.where(F.size(FAILED) > 0))
    return Quarantine(clean, held)
