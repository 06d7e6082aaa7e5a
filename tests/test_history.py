"""Type-2 history over three runs: tracked changes, deletes and returns."""

from __future__ import annotations

import datetime as dt

import pytest

from finmart.operators.scd2 import EmptySnapshotSource, point_in_time, scd2_apply

T1, T2, T3 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 3)
SCHEMA = "card int, city string, job string, street string"


def _run(spark, history, rows, t):
    src = spark.createDataFrame(rows, SCHEMA)
    out = scd2_apply(history, src, "card", ["city", "job"], t)
    return spark.createDataFrame(out.collect(), out.schema)


def test_three_runs(spark):
    h = _run(spark, None, [(1, "A", None, "s1"), (2, "B", "j", "s1"), (3, "C", "j", "s1")], T1)
    h = _run(spark, h, [(1, "A", "j", "s1"), (2, "B", "j", "s2")], T2)
    h = _run(spark, h, [(1, "A", "j", "s1"), (2, "D", "j", "s2"), (3, "C", "j", "s1")], T3)
    got = sorted((r.card, r.valid_from, r.valid_to, r.street) for r in h.collect())
    assert got == [
        (1, T1, T2, "s1"),
        (1, T2, None, "s1"),
        (2, T1, T3, "s1"),
        (2, T3, None, "s2"),
        (3, T1, T2, "s1"),
        (3, T3, None, "s1"),
    ]
    assert len({r.scd_id for r in h.collect()}) == 6
    # Rerunning with the same time and source changes nothing.
    again = _run(spark, h, [(1, "A", "j", "s1"), (2, "D", "j", "s2"), (3, "C", "j", "s1")], T3)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, h.collect()), key=repr)

    # A purchase loaded exactly at T2 for card 3 falls between its versions.
    facts = spark.createDataFrame([(3, T2), (3, T1), (2, T2)], "card int, at timestamp_ntz")
    pit = {(r.card, r.at): r.city for r in point_in_time(facts, h, "card", "at", ["city"]).collect()}
    assert pit == {(3, T2): None, (3, T1): "C", (2, T2): "B"}


def test_empty_source_is_refused(spark):
    h = _run(spark, None, [(1, "A", "j", "s")], T1)
    with pytest.raises(EmptySnapshotSource):
        scd2_apply(h, spark.createDataFrame([], SCHEMA), "card", ["city", "job"], T2)
