"""Loads that touch a part of a table: what they leave alone, and that they end where full runs do.

Transactions are made up by the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from finmart.functions.calendar import timestamp_literal
from finmart.operators.scd2 import EmptySnapshotSource
from finmart.plans import history, staging
from finmart.schemas import RAW_TRANSACTIONS, names
from finmart.storage import TableStore
from tests.conftest import assert_same_rows

SCHEMA = ", ".join(f"`{n}` {t}" for n, t in RAW_TRANSACTIONS)
DAYS = [dt.datetime(2021, 1, d, 6) for d in (5, 6, 7, 8, 9)]


@pytest.fixture
def codes(spark):
    return spark.createDataFrame([("USD", "US Dollar", "North America")], "currency_code string, currency_name string, region string")


def raw_row(number, card, loaded, month=12, **more):
    values = dict.fromkeys(names(RAW_TRANSACTIONS)) | {"trans_num": number, "cc_num": card and Decimal(card), "_loaded_at": loaded} | more
    values["trans_date_trans_time"] = dt.datetime(2020, month, 3, 10) if month else None
    return tuple(values[n] for n in names(RAW_TRANSACTIONS))


def made_up_loads(spark, seed):
    """Cards move, numbers are missing, repeat, change their card or their month."""
    rng = random.Random(seed)
    rows = []
    for loaded in DAYS:
        for _ in range(30):
            number = rng.choice([None, *(f"t{i}" for i in range(40))])
            rows.append(raw_row(number, rng.choice([None, *range(1, 9)]), loaded, rng.choice([None, *range(1, 13)]), city=rng.choice("ABC"), amt=float(rng.randint(1, 9))))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
def test_daily_history_equals_runs_over_everything(spark, tmp_path, seed):
    raw = made_up_loads(spark, seed)
    store = TableStore(spark, str(tmp_path))
    got = history.replay_snapshots(store, raw, "daily")
    for t in DAYS:
        want = history.snapshot_run(store, staging.stage_transactions(raw.where(raw["_loaded_at"] <= timestamp_literal(t))), t, "full")
    assert_same_rows(got.collect(), want.collect())
    again = history.snapshot_day(store, raw, DAYS[-1], "daily")
    assert_same_rows(again.collect(), want.collect())


def test_history_refuses_an_empty_source(spark, tmp_path):
    with pytest.raises(EmptySnapshotSource):
        history.snapshot_day(TableStore(spark, str(tmp_path)), spark.createDataFrame([], SCHEMA), DAYS[0])


def test_a_card_is_described_as_by_staging_everything(spark):
    for seed in (4, 5):
        raw = made_up_loads(spark, seed)
        assert_same_rows(history.loaded_cards(raw).collect(), history._card_rows(staging.stage_transactions(raw)).collect())


def test_staged_columns_alone_are_those_of_the_whole_row(spark):
    raw = made_up_loads(spark, 7)
    raw = raw.union(raw.withColumn("cc_num", raw["cc_num"] + 1))  # versions that only the card tells apart
    for columns in (["trans_num"], ["trans_num", "card_number", "_source_loaded_at"], ["city", "trans_num"]):
        part = staging.stage_transactions(raw, columns)
        assert_same_rows(part.collect(), staging.stage_transactions(raw).select(*columns).collect())
    assert "job" not in staging.stage_transactions(raw, ["trans_num", "card_number"])._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]


def test_a_few_cards_leave_a_load_unshuffled(spark):
    raw = made_up_loads(spark, 8)
    cards = history._computed(raw.selectExpr("cc_num AS card_number").where("card_number < 3").distinct())
    plan = raw.join(cards, raw["cc_num"] == cards["card_number"], "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
