"""Customer history: a type-2 snapshot of each card's tracked attributes.

The history is kept in parts: open versions, and closed ones by the month in which they
closed. A run reads and writes the open part and adds to one month. The daily
replay also keeps the row that describes each card, so a day stages its own loads
and not all earlier ones.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.calendar import timestamp_literal
from finmart.operators.scd2 import EmptySnapshotSource, point_in_time, scd2_apply
from finmart.plans import dimensions, staging
from finmart.plans.incremental_facts import by_load
from finmart.schemas import SNAP_CUSTOMERS, names
from finmart.storage import TableStore

SNAP_CUSTOMERS_TABLE = "snap_customers"
HISTORY_PART = "IF(valid_to IS NULL, 'open', date_format(valid_to, 'yyyy-MM'))"
TRACKED_COLUMNS = ["city", "state", "zip_code", "job"]
# What says, of a fact row, whose attributes it gets and as of when.
LOADED_COLUMNS = ["transaction_key", "trans_num", "card_number", "_source_loaded_at"]
SNAPSHOT_COLUMNS = ["card_number", *dimensions.CUSTOMER_ATTRIBUTES, "_source_loaded_at"]


def _card_rows(stg_transactions: DataFrame) -> DataFrame:
    """The staged row that describes each non-NULL card, picked as the customer dimension picks."""
    return dimensions.latest_customer_rows(stg_transactions).where(F.col("card_number").isNotNull())


def _compare(store: TableStore, card_rows: DataFrame, run_ts: dt.datetime, name: str) -> DataFrame:
    """Update the open versions from one row per card and return the whole history."""
    current = ["open", ""]  # a history stored without parts has all versions in one
    history = store.read_parts(name, current) if store.exists(name) else None
    new = scd2_apply(history, card_rows.select(*SNAPSHOT_COLUMNS), "card_number", TRACKED_COLUMNS, run_ts, allow_empty_source=True)
    store.change(name, new.select(*names(SNAP_CUSTOMERS)), HISTORY_PART, current)
    return store.read(name)


def _refuse_empty(rows: DataFrame) -> None:
    if rows.where(F.col("card_number").isNotNull()).isEmpty():
        raise EmptySnapshotSource("no card in the snapshot's source; refusing to close every version")


def snapshot_run(store: TableStore, stg_transactions: DataFrame, run_ts: dt.datetime, name: str = SNAP_CUSTOMERS_TABLE) -> DataFrame:
    """One run over all staged transactions."""
    _refuse_empty(stg_transactions)
    return _compare(store, _card_rows(stg_transactions), run_ts, name)


def _computed(rows: DataFrame) -> DataFrame:
    """``rows``, kept and computed now: joins with them then know their size, and while it is small the other side isn't shuffled."""
    rows = rows.persist()
    rows.count()
    return rows


def _searched(seen: DataFrame, cards: DataFrame) -> DataFrame:
    """The row that describes each of ``cards``, from all raw rows ``seen`` that share a transaction number with theirs."""
    theirs = _computed(seen.join(cards, F.col("cc_num") == F.col("card_number"), "left_semi").select(F.col("trans_num").alias("again")).distinct())
    versions = seen.join(theirs, F.col("trans_num").eqNullSafe(F.col("again")), "left_semi")
    return _card_rows(staging.stage_transactions(versions)).join(cards, "card_number", "left_semi")


def loaded_cards(loaded: DataFrame) -> DataFrame:
    """The row that describes each card of the raw rows ``loaded``, without staging them all.

    The best row of a card counts if it is the version of its transaction that staging keeps. Only where it
    isn't, the card's transactions are staged."""
    best = _computed(_card_rows(staging.clean_transactions(loaded)))
    numbers = best.select(F.col("trans_num").alias("again")).distinct()
    versions = loaded.join(numbers, F.col("trans_num").eqNullSafe(F.col("again")), "left_semi")
    kept = staging.stage_transactions(versions).select(*[F.col(c).alias(f"__{c}") for c in best.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in best.columns])
    sure = _computed(best.join(kept, same, "left_semi"))
    others = _computed(best.join(sure, "card_number", "left_anti").select("card_number"))
    return sure if others.isEmpty() else sure.unionByName(_searched(loaded, others))


def described_cards(before: DataFrame, loaded: DataFrame, seen: DataFrame) -> DataFrame:
    """The row that describes each card after the raw rows ``loaded``, given those ``before`` them.

    A later load describes a card better, so cards with new rows take one of these and others keep
    theirs. A kept row goes when its transaction is loaded again for another card; then an
    older transaction describes the card. Only for such cards all rows ``seen`` so far are searched."""
    new = _computed(loaded_cards(loaded))
    old = before.join(new.select("card_number"), "card_number", "left_anti")
    numbers = old.select(F.col("trans_num").alias("again")).distinct()
    replaced = F.col("trans_num").eqNullSafe(F.col("again"))
    again = loaded.select("trans_num").join(numbers, replaced, "left_semi").select(F.col("trans_num").alias("again")).distinct()
    again = _computed(again)
    moved = _computed(old.join(again, replaced, "left_semi").select("card_number"))
    result = new.unionByName(old.join(again, replaced, "left_anti"))
    if not moved.isEmpty():
        result = result.unionByName(_searched(seen, moved))
    return result


def snapshot_day(store: TableStore, raw: DataFrame, run_ts: dt.datetime, name: str = SNAP_CUSTOMERS_TABLE) -> DataFrame:
    """One run over the raw rows loaded up to ``run_ts``, of which it stages those since the run before.

    The row that describes each card is kept in ``<name>_cards``."""
    cards = f"{name}_cards"
    seen = raw.where(F.col("_loaded_at") <= timestamp_literal(run_ts))
    if store.exists(cards):
        upto = dt.datetime.fromisoformat(store.note(cards, "upto"))
        loaded = seen.where(F.col("_loaded_at") > timestamp_literal(upto))
        rows = described_cards(store.read(cards), loaded, seen)
    else:
        rows = loaded_cards(seen)
    held = store.part_names(cards)
    store.change(cards, rows, replaced=held, notes={"upto": run_ts.isoformat()})
    rows = store.read(cards)
    _refuse_empty(rows)
    return _compare(store, rows, run_ts, name)


def daily_run_times(raw: DataFrame) -> list[dt.datetime]:
    """One run per calendar date of ``_loaded_at``: that date's latest load."""
    rows = (
        raw.groupBy(F.to_date("_loaded_at").alias("d"))
        .agg(F.max("_loaded_at").alias("t"))
        .where(F.col("d").isNotNull())
        .orderBy("d")
        .collect()
    )
    return [r["t"] for r in rows]


def replay_snapshots(store: TableStore, raw: DataFrame, name: str = SNAP_CUSTOMERS_TABLE) -> DataFrame:
    """Replay the daily snapshot over the load history: each run sees the
    rows loaded up to its time."""
    out = store.read_or_none(name)
    raw = by_load(store, raw, name)
    for t in daily_run_times(raw):
        out = snapshot_day(store, raw, t, name)
    return out


def attributes_at_load(fact_transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each transaction with the customer attributes in force when it was loaded."""
    f = fact_transactions.select(*LOADED_COLUMNS)
    return point_in_time(f, snapshots, "card_number", "_source_loaded_at", TRACKED_COLUMNS)
