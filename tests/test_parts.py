"""Tables in parts: what a change rewrites, what a crash leaves, and how columns follow."""

import os

import pytest

from finmart.storage import TableStore

SCHEMA = "id int, month string, amount double"
MONTH = "month"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def rows(store, name="t"):
    return sorted(map(tuple, store.read(name).collect()), key=repr)


def frame(store, *data, schema=SCHEMA):
    return store.spark.createDataFrame(list(data), schema)


def test_a_change_rewrites_only_its_parts(store):
    store.change("t", frame(store, (1, "01", 1.0), (2, "02", 2.0), (3, None, 3.0)), MONTH)
    before = store._current("t")["parts"]
    store.change("t", frame(store, (4, "02", 4.0)), MONTH, replaced=["02"])
    after = store._current("t")["parts"]
    assert rows(store) == [(1, "01", 1.0), (3, None, 3.0), (4, "02", 4.0)]
    assert (after["01"], after["none"]) == (before["01"], before["none"]) and after["02"] != before["02"]
    assert store.part_names("t") == ["01", "02", "none"]
    assert [r.id for r in store.read_parts("t", ["02", "07"]).collect()] == [4]


def test_part_names_of_any_characters(store):
    store.change("t", frame(store, (1, "a/b: c=d%", 1.0), (2, "é", 2.0)), MONTH)
    assert store.part_names("t") == ["a/b: c=d%", "é"]
    store.change("t", frame(store, (3, "a/b: c=d%", 3.0)), MONTH, replaced=["a/b: c=d%"])
    assert rows(store) == [(2, "é", 2.0), (3, "a/b: c=d%", 3.0)]


def test_rows_appear_in_one_step(store, monkeypatch):
    store.write("t", frame(store, (1, "01", 1.0)))
    monkeypatch.setattr(store, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):  # the job dies after its rows are on disk
        store.change("t", frame(store, (2, "01", 2.0)))
    monkeypatch.undo()
    assert rows(store) == [(1, "01", 1.0)]
    added = store.change("t", frame(store, (3, "01", 3.0)))
    assert added.count() == 1 and rows(store) == [(1, "01", 1.0), (3, "01", 3.0)]
    assert rows(TableStore(store.spark, store.root)) == rows(store)


def test_nothing_to_change_makes_no_version(store):
    for part in (None, MONTH):
        assert store.change("t", frame(store), part).count() == 0
        assert rows(store) == []
    path = store.path("t")
    store.change("t", frame(store), MONTH, replaced=["09"])
    assert store.path("t") == path


def test_new_columns_rewrite_no_old_rows(store):
    store.change("t", frame(store, (1, "01", 1.0)), MONTH)
    old = store._current("t")["parts"]["01"][0][0]
    store.change("t", frame(store, ("2", "02", "x"), schema="id string, month string, note string"), MONTH)
    assert store.read("t").dtypes == [("id", "string"), ("month", "string"), ("note", "string")]
    assert rows(store) == [("1", "01", None), ("2", "02", "x")]
    assert store._current("t")["parts"]["01"][0][0] == old


def test_unused_folders_of_the_run_go(store):
    older = TableStore(store.spark, store.root)
    older.change("t", frame(store, (0, "01", 0.0)), MONTH)
    for i in range(1, 6):
        store.change("t", frame(store, (i, "01", float(i))), MONTH, replaced=["01"], notes={"batch": i})
    kept = [v for v in sorted(os.listdir(f"{store.root}/t")) if os.path.exists(f"{store.root}/t/{v}/rows/table_part=01")]
    assert kept == ["v000001", "v000004", "v000005", "v000006"]  # what another run wrote isn't this run's to delete
    assert rows(store) == [(5, "01", 5.0)] and store.note("t", "batch") == 5 and store.note("t", "other") is None
