"""Whitening against a plain computation; the vectors are made up by the tests."""

import math
import random

import numpy as np

from finmart.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v and [c if c is None else float(c) for c in v], "other", "other") for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = random.Random(1)
    good = [[rng.gauss(0, s) + 3 for s in (0.1, 2.0, 0.5, 1.0, 0.02, 0.7)] for _ in range(300)]
    good += good[:40]
    odd = [None, [], [1.0, None, 0, 0, 0, 0], [math.nan] * 6, [math.inf, 0, 0, 0, 0, 0], [1.0, 2.0]]
    got = whiten(table(spark, good + odd)).orderBy("vec_id", "component").collect()

    x = np.floor(256 * np.array(good, np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(len(good)) for c in (1, 2, 3, 4)]
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    np.testing.assert_allclose(found * np.sign(found[0]), want * np.sign(want[0]), atol=1e-10)
    np.testing.assert_allclose([r.explained for r in got[:4]], values[:4] / values.sum(), rtol=1e-12)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-10
    assert [r.deviation for r in got[::4]] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond 64 bits
        basis = basis @ (3 * np.eye(40) - basis.T @ basis) / 2
    values = np.sort(np.r_[1 + 1e-9 * np.arange(5), 0.5, 0.5 + 1e-7, rng.uniform(0, 0.3, 33)])[::-1].astype(np.longdouble)
    found, vectors = eigenvectors(basis * values @ basis.T)
    np.testing.assert_allclose(found.astype(float), values.astype(float), rtol=0, atol=1e-15)
    overlap = np.abs(vectors.T @ basis).astype(float)
    np.testing.assert_allclose(overlap[:7, :7], np.eye(7), atol=1e-9)


def test_equal_eigenvalues_give_orthogonal_components():
    values, vectors = eigenvectors(np.diag([2.0, 2.0, 2.0, 1.0]))
    assert [float(v) for v in values] == [2, 2, 2, 1]
    np.testing.assert_allclose((vectors.T @ vectors).astype(float), np.eye(4), atol=1e-15)


def test_tables_without_variance_give_no_rows(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [None, []])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    one_direction = whiten(table(spark, [[0.0, 1.0], [1.0, 1.0]])).orderBy("vec_id").collect()
    assert [(r.component, abs(r.whitened), r.explained, r.deviation) for r in one_direction] == [(1, 1.0, 1.0, 256**2)] * 2
