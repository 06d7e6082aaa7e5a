"""The warehouse's declared data tests, run together on one build.

Column tests of a table (not-NULL and accepted values) are counted in one
aggregation, i.e. one scan per table; uniqueness and relationship tests are
one grouped aggregation each. The result is one row per test.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.plans import checks
from finmart.sources.prices import ohlcv_normalize

# Declared tests per table: not_null columns, unique columns, accepted values,
# relationships (column -> (parent table, parent key)).
DECLARED_TESTS: dict[str, dict] = {
    "raw_transactions": {"not_null": ["trans_num"]},
    "raw_prices": {"not_null": ["ticker", "date", "close"]},
    "raw_rates": {
        "not_null": ["base_currency", "target_currency", "date", "rate"],
        "accepted_values": {"target_currency": checks.FX_TARGETS},
    },
    "stg_transactions": {
        "not_null": ["trans_num", "transaction_at", "transaction_date", "transaction_amount", "merchant_name"],
        "unique": ["trans_num"],
        "accepted_values": {"gender": checks.ACCEPTED_GENDERS, "is_fraud": checks.ACCEPTED_FRAUD_FLAGS},
    },
    "stg_market_prices": {"not_null": ["ticker_symbol", "price_date", "close_price"]},
    "stg_exchange_rates": {
        "not_null": ["base_currency", "target_currency", "rate_date", "exchange_rate"],
        "accepted_values": {"target_currency": checks.FX_TARGETS},
    },
    "dim_dates": {"not_null": ["date_key", "date_day"], "unique": ["date_key", "date_day"]},
    "dim_currencies": {"not_null": ["currency_key", "currency_code"], "unique": ["currency_key"]},
    "dim_customers": {
        "not_null": ["customer_key"],
        "unique": ["customer_key"],
        "accepted_values": {"gender": checks.ACCEPTED_CUSTOMER_GENDERS},
    },
    "dim_merchants": {"not_null": ["merchant_key", "merchant_name", "category"], "unique": ["merchant_key"]},
    "dim_securities": {"not_null": ["security_key", "ticker_symbol"], "unique": ["security_key"]},
    "fact_transactions": {
        "not_null": [
            "transaction_key", "date_key", "currency_key", "customer_key", "merchant_key",
            "trans_num", "transaction_amount", "is_fraud",
        ],
        "unique": ["transaction_key"],
        "accepted_values": {"is_fraud": checks.ACCEPTED_FRAUD_FLAGS},
        "relationships": {
            "date_key": ("dim_dates", "date_key"),
            "currency_key": ("dim_currencies", "currency_key"),
            "customer_key": ("dim_customers", "customer_key"),
            "merchant_key": ("dim_merchants", "merchant_key"),
        },
    },
    "fact_daily_prices": {
        "not_null": ["price_key", "date_key", "currency_key", "security_key", "ticker_symbol", "close_price"],
        "unique": ["price_key"],
        "relationships": {
            "date_key": ("dim_dates", "date_key"),
            "currency_key": ("dim_currencies", "currency_key"),
            "security_key": ("dim_securities", "security_key"),
        },
    },
    "fact_exchange_rates": {
        "not_null": ["rate_key", "date_key", "base_currency_key", "target_currency_key", "exchange_rate"],
        "unique": ["rate_key"],
        "relationships": {
            "date_key": ("dim_dates", "date_key"),
            "base_currency_key": ("dim_currencies", "currency_key"),
            "target_currency_key": ("dim_currencies", "currency_key"),
        },
    },
    "currency_codes": {"not_null": ["currency_code", "currency_name", "region"], "unique": ["currency_code"]},
    "snap_customers": {"not_null": ["card_number"]},
}


class DataQualityError(RuntimeError):
    """Raised when a run's data tests fail."""


def _column_tests(name: str, df: DataFrame, spec: dict) -> DataFrame | None:
    aggs = []
    for c in spec.get("not_null", []):
        aggs.append((f"not_null__{name}__{c}", F.count_if(F.col(c).isNull())))
    for c, values in spec.get("accepted_values", {}).items():
        aggs.append((f"accepted_values__{name}__{c}", F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(values))))
    if not aggs:
        return None
    row = df.agg(*[expr.cast("bigint").alias(f"t{i}") for i, (_, expr) in enumerate(aggs)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(test).alias("test_name"), F.col(f"t{i}").alias("failing_rows")) for i, (test, _) in enumerate(aggs)])
    )
    return row.select(stacked.alias("r")).select("r.test_name", "r.failing_rows")


def _unique_tests(frames: Mapping[str, DataFrame]) -> DataFrame | None:
    """All uniqueness tests in one aggregation: every tested value becomes a
    (test, value) row, duplicates are counted per test with one shuffle."""
    parts = []
    for name, spec in DECLARED_TESTS.items():
        cols = spec.get("unique", [])
        if not cols:
            continue
        pairs = F.array(
            *[F.struct(F.lit(f"unique__{name}__{c}").alias("test_name"), F.col(c).cast("string").alias("v")) for c in cols]
        )
        parts.append(frames[name].select(F.explode(pairs).alias("p")).select("p.test_name", "p.v"))
    if not parts:
        return None
    values = _union_all(parts).where(F.col("v").isNotNull())
    dups = values.groupBy("test_name", "v").count().where(F.col("count") > 1)
    return dups.groupBy("test_name").agg(F.count(F.lit(1)).cast("bigint").alias("failing_rows"))


def _relationship_tests(frames: Mapping[str, DataFrame]) -> DataFrame | None:
    """All foreign-key tests at once: each fact is scanned once for all of its
    keys; keys are reduced to distinct values with counts before a single
    anti join against the union of the parent keys."""
    children, parents, seen = [], [], set()
    for name, spec in DECLARED_TESTS.items():
        rel = spec.get("relationships", {})
        if not rel:
            continue
        pairs = F.array(
            *[
                F.struct(
                    F.lit(f"relationships__{name}__{c}").alias("test_name"),
                    F.lit(parent).alias("parent"),
                    F.col(c).cast("string").alias("key_value"),
                )
                for c, (parent, _) in rel.items()
            ]
        )
        children.append(frames[name].select(F.explode(pairs).alias("p")).select("p.*"))
        for parent, parent_col in rel.values():
            if (parent, parent_col) not in seen:
                seen.add((parent, parent_col))
                parents.append(
                    frames[parent].select(F.lit(parent).alias("parent"), F.col(parent_col).cast("string").alias("key_value"))
                )
    if not children:
        return None
    keys = (
        _union_all(children)
        .where(F.col("key_value").isNotNull())
        .groupBy("test_name", "parent", "key_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orphans = keys.join(_union_all(parents).distinct(), ["parent", "key_value"], "left_anti")
    return orphans.groupBy("test_name").agg(F.sum("n").cast("bigint").alias("failing_rows"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _check_rows(test: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failing_rows")).select(
        F.lit(test).alias("test_name"), "failing_rows"
    )


def run_suite(
    tables: Mapping[str, Callable[[], DataFrame]], as_of=checks.DEFAULT_CHECK_AS_OF, persist: bool = True
) -> DataFrame:
    """Run every declared test plus the custom checks over ``tables`` (name ->
    DataFrame factory; the names of ``DECLARED_TESTS``) and return one row
    per test.

    The suite is executed here: unless the tables are already stored
    (``persist=False``), each is persisted while its tests run (computed
    once, recomputed from lineage if a cached block is lost); the results --
    one small row per test -- are collected and the caches released."""
    frames = {name: (build().persist() if persist else build()) for name, build in tables.items()}
    try:
        results = suite_plan(frames, as_of).collect()
    finally:
        if persist:
            for df in frames.values():
                df.unpersist()
    spark = next(iter(frames.values())).sparkSession
    return spark.createDataFrame(
        [tuple(r) for r in results], "test_name string, failing_rows bigint, passed boolean"
    )


def suite_plan(frames: Mapping[str, DataFrame], as_of=checks.DEFAULT_CHECK_AS_OF) -> DataFrame:
    """The lazy union of every test's failure count."""
    spark = next(iter(frames.values())).sparkSession
    parts: list[DataFrame] = []
    for name, spec in DECLARED_TESTS.items():
        col_part = _column_tests(name, frames[name], spec)
        if col_part is not None:
            parts.append(col_part)
    # Grouped tests report only failing tests; join them to the full list of
    # test names so passing tests show 0.
    grouped_names = [
        f"{kind}__{name}__{c}"
        for name, spec in DECLARED_TESTS.items()
        for kind, cols in (("unique", spec.get("unique", [])), ("relationships", list(spec.get("relationships", {}))))
        for c in cols
    ]
    listing = spark.createDataFrame([(n,) for n in grouped_names], "test_name string")
    found = [d for d in (_unique_tests(frames), _relationship_tests(frames)) if d is not None]
    if found:
        failing = _union_all(found)
        parts.append(
            listing.join(F.broadcast(failing), "test_name", "left").select(
                "test_name", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows")
            )
        )
    parts += [
        _check_rows("check_no_future_transactions", checks.check_no_future_transactions(frames["fact_transactions"], as_of)),
        _check_rows("check_positive_prices", checks.check_positive_prices(frames["fact_daily_prices"])),
        _check_rows("check_positive_rates", checks.check_positive_rates(frames["fact_exchange_rates"])),
        _check_rows(
            "check_row_count_match",
            checks.check_row_count_match(frames["fact_transactions"], frames["stg_transactions"]),
        ),
    ]
    return _union_all(parts).withColumn("passed", F.col("failing_rows") == 0)


def raise_for_failures(results: DataFrame) -> None:
    """Fail a run whose tests failed (collects one row per failing test)."""
    failed = results.where(~F.col("passed")).select("test_name", "failing_rows").collect()
    if failed:
        listing = ", ".join(f"{r.test_name}={r.failing_rows}" for r in failed)
        raise DataQualityError(f"{len(failed)} data tests failed: {listing}")


def warehouse_suite_tables(spark: SparkSession, w, snapshots: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Suite inputs for a full build over raw tables (raw prices normalized)."""
    return {
        "raw_transactions": lambda: w.raw("card_txns"),
        "raw_prices": lambda: ohlcv_normalize(w.raw("price_bars")),
        "raw_rates": lambda: w.raw("fx_rates"),
        "stg_transactions": lambda: w.stg_transactions,
        "stg_market_prices": lambda: w.stg_market_prices,
        "stg_exchange_rates": lambda: w.stg_exchange_rates,
        "dim_dates": lambda: w.dim_dates,
        "dim_currencies": lambda: w.dim_currencies,
        "dim_customers": lambda: w.dim_customers,
        "dim_merchants": lambda: w.dim_merchants,
        "dim_securities": lambda: w.dim_securities,
        "fact_transactions": lambda: w.fact_transactions,
        "fact_daily_prices": lambda: w.fact_daily_prices,
        "fact_exchange_rates": lambda: w.fact_exchange_rates,
        "currency_codes": lambda: w.currency_codes,
        "snap_customers": lambda: snapshots,
    }
