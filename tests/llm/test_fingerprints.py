"""Fingerprints against plain string edits; texts are made up by the tests."""

import random
from hashlib import sha256

import numpy as np

from finmart.llm.fingerprints import fingerprints, likeness, sketches

SCHEMA = "doc_id long, text string, task int, edge string, packed string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(n))


def table(spark, texts, partitions=4):
    return spark.createDataFrame([(i, t, 7, "other", "other") for i, t in texts], SCHEMA).repartition(partitions)


def test_edited_texts_and_their_likeness(spark):
    rng = random.Random(4)
    texts = [(i * 3 - 50, prose(rng, rng.randint(20, 400))) for i in range(200)]
    texts += [(1000, None), (1001, ""), (1002, "é"), (1003, "Zażółć"), (1004, " " * 5000), (1005, "long word " * 30_000), (1006, texts[0][1]), (1007, texts[0][1])]
    got = {r.doc_id: r for r in fingerprints(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        text, row = text or "", got[doc_id]
        part = len(text) // 4
        edited = text[: len(text) - part] + (following or "")[:part]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
    assert got[1006].fingerprint == got[1007].fingerprint == got[-50].fingerprint
    assert got[1006].near_next == got[1007].near_next == got[1000].near_next == 1
    prose_rows = [got[i] for i, _ in texts[:199]]
    assert min(r.near_edited for r in prose_rows) > 0.55 and 0.7 < np.mean([r.near_edited for r in prose_rows]) < 0.8
    assert max(r.near_next for r in prose_rows) < 0.15


def test_a_passage_is_recognised_at_any_offset():
    rng = random.Random(5)
    passage = prose(rng, 300)
    texts = [passage, *[prose(rng, 1)[:k] + passage for k in range(1, 8)]]
    rows = sketches([t.encode() for t in texts])
    assert likeness(np.repeat(rows[:1], 7, axis=0), rows[1:]).min() > 0.95


def test_order_with_missing_and_repeated_ids(spark):
    texts = [(None, "first text of all"), (None, "first text of all"), (5, "b" * 40), (5, "b" * 40), (7, "the last one here")]
    got = sorted(fingerprints(table(spark, texts)).collect(), key=lambda r: (r.doc_id or 0, r.near_next))
    assert [r.n_chars for r in got] == [17, 17, 40, 40, 17]
    assert got[4].edited_sha256 == sha256(b"the last one firs").hexdigest()
    assert got[1].near_next == got[3].near_next == 1


def test_small_tables(spark):
    assert fingerprints(table(spark, [])).count() == 0
    only = fingerprints(table(spark, [(1, "alone in the world")])).first()
    assert only.edited_sha256 == sha256(b"alone in the walon").hexdigest() and only.near_next == 1
