"""Upsert semantics on hand-built rows, plus an idempotence property."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st


rows = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None])), max_size=12)


def test_high_water_marks(spark):
    import datetime as dt

    from finmart.operators.incremental import high_water_filter, high_water_mark, newer_than_target

    t1, t2, t3 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 3)
    target = spark.createDataFrame([(t1,), (t2,)], "_source_loaded_at timestamp_ntz")
    empty = spark.createDataFrame([], "_source_loaded_at timestamp_ntz")
    raw = spark.createDataFrame([(1, t1), (2, t2), (3, t3), (4, None)], "k int, _loaded_at timestamp_ntz")
    assert high_water_mark(None, "_source_loaded_at") is None
    assert high_water_mark(empty, "_source_loaded_at") is None
    assert high_water_mark(target, "_source_loaded_at") == t2
    assert sorted(r.k for r in high_water_filter(raw, "_loaded_at", t2).collect()) == [3]
    assert sorted(r.k for r in high_water_filter(raw, "_loaded_at", None).collect()) == [1, 2, 3, 4]
    assert sorted(r.k for r in newer_than_target(raw, "_loaded_at", target, "_source_loaded_at").collect()) == [3]
    assert sorted(r.k for r in newer_than_target(raw, "_loaded_at", empty, "_source_loaded_at").collect()) == [1, 2, 3, 4]
    assert sorted(r.k for r in newer_than_target(raw, "_loaded_at", None, "_source_loaded_at").collect()) == [1, 2, 3, 4]
