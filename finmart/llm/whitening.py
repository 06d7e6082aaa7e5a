"""Whitening of embeddings by refined principal components.

Vectors become whole numbers, so their covariance is summed exactly by Spark
and comes out the same however the rows are dealt out. Its eigenvectors are
first found in 32-bit floats, which is fast but rough, and then corrected by a
few matrix products in extended precision (Ogita and Aishima's iteration).
Eigenvalues too close for the correction form clusters; each gets a small
eigenproblem of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.batches import mapped
from finmart.llm.stored import stored

SCALE = 256
COMPONENTS = 4
MOST_ROUNDS = 12
_WIDE = np.longdouble


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) with x = floor(256 * component); vectors that are null, empty or hold null, NaN or infinite components are left out."""
    usable = "size(embedding) > 0 AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('Infinity'))"
    return vectors.where(usable).select("vec_id", F.expr(f"transform(embedding, c -> floor({SCALE} * double(c)))").alias("x"))


def _summed_products(fit: DataFrame, width: int, values: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(column sums, sum of outer products) of ``values(x)`` over all fitted vectors.

    A task sends one row per dimension, whatever the number of its vectors.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                found = values(_matrix(batch["x"], width))
                total = total + np.vstack([found.sum(axis=0), found.T @ found])
        if isinstance(total, np.ndarray):
            line, place = np.indices(total.shape, np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(line), pa.array(place), pa.array(total.ravel())], names=["line", "place", "part"])

    sums = fit.select("x").transform(mapped, products, "line int, place int, part double").groupBy("line", "place").agg(F.sum("part").alias("part")).toPandas()
    size = int(sums["place"].max()) + 1
    table = np.zeros((size + 1, size))
    table[sums["line"], sums["place"]] = sums["part"]
    return table[0], table[1:]


@dataclass
class Whitener:
    """Principal components of n different vectors whose entries sum to ``sums``.

    ``components`` holds a unit eigenvector per column, ``variances`` their eigenvalues.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums: every vector's distance from the mean, times n, as whole numbers."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (self.offsets(x) / self.n) @ (self.components / np.sqrt(self.variances))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues falling, unit eigenvectors as columns) of a symmetric matrix, both in extended precision."""
    matrix = matrix.astype(_WIDE)
    size = float(np.abs(matrix).max()) or 1.0
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(_WIDE)
    one = np.eye(len(matrix), dtype=_WIDE)
    last = np.inf
    for _ in range(MOST_ROUNDS):
        lack = one - vectors.T @ vectors
        form = vectors.T @ scaled @ vectors
        values = np.diag(form) / (1 - np.diag(lack))
        error = 2 * (np.linalg.norm((form - np.diag(values)).astype(float)) + np.linalg.norm(lack.astype(float)))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= error
        correction = np.where(close, lack / 2, (form + values[None, :] * lack) / np.where(close, 1, gap))
        vectors = vectors + vectors @ correction
        change = float(np.abs(correction).max())
        vectors = _split_clusters(scaled, vectors, values, error)
        if change < 1e-17 or change >= last and change < 1e-15:
            break
        last = change
    vectors = vectors / np.sqrt((vectors * vectors).sum(axis=0))
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def _split_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, error: float) -> np.ndarray:
    """Turn the vectors of each run of eigenvalues less than ``error`` apart into eigenvectors within their own span."""
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1):
        if len(cluster) > 1:
            basis = vectors[:, cluster]
            middle = values[cluster].mean()
            # What is left after the shift is as small as the cluster is narrow, so 64 bits resolve it.
            inner = basis.T @ (matrix @ basis - middle * basis)
            spread = np.abs(inner).max()
            if spread > 0:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * spread)).astype(float))[1]
                vectors[:, cluster] = basis @ turn.astype(_WIDE)
    return vectors


def fit_whitener(fit: DataFrame, width: int, components: int = COMPONENTS) -> Whitener:
    """Components of the covariance (divisor n) of ``fit``, a stored table of different whole vectors ``x`` of ``width`` entries.

    Entries are centred on the whole number next to their mean before they are
    multiplied; what remains of the mean is taken off exactly. Sums up to
    2^53 are exact. Directions without variance give no component.
    """
    row = fit.select(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(width)]).first()
    n, sums = row[0], np.array(row[1:], np.int64)
    near = np.array([round(int(s) / n) for s in sums], np.int64)
    left, products = _summed_products(fit, width, lambda x: (x - near).astype(np.float64))
    left = np.array([int(v) for v in left], object)
    exact = n * np.array([[int(v) for v in line] for line in products], object) - np.outer(left, left)
    # Whole numbers of any length; the high and low halves keep them to extended precision.
    high = exact.astype(float)
    low = (exact - np.array([[int(v) for v in line] for line in high], object)).astype(float)
    covariance = (high.astype(_WIDE) + low) / _WIDE(n) / _WIDE(n)
    values, vectors = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = int((values[:components] > width * np.finfo(float).eps * trace).sum())
    return Whitener(n, sums, vectors[:, :kept].astype(float), values[:kept].astype(float), trace)


def identity_error(fit: DataFrame, whitener: Whitener, width: int) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest difference, measured over ``fit``."""
    sums, products = _summed_products(fit, width, whitener.whitened)
    mean = sums / whitener.n
    return float(np.abs(products / whitener.n - np.outer(mean, mean) - np.eye(len(mean))).max())


_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector in ``vectors`` (vec_id, embedding).

    Returns a row per vector and component: vec_id, component (from 1, by falling
    variance), n (different vectors that the components are fitted on), deviation
    (the squared length of n * x - sums, exact), whitened, explained (the
    component's share of all variance) and identity_error. Vectors that are null, empty or hold
    null, NaN or infinite entries are left out, as are those of another length than
    most (the longer of equally frequent ones). Repeated vectors are fitted once and all returned.
    A table without usable vectors, or with one vector only, gives no rows. Other columns are ignored.
    """
    whole = whole_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))
    usual = whole.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], _SCHEMA)
    width = usual["width"]
    whole = whole.where(F.size("x") == width)
    fit = stored(whole.select("x").distinct(), "vectors")
    whitener = fit_whitener(fit, width, components)
    found = len(whitener.variances)
    if not found:
        return vectors.sparkSession.createDataFrame([], _SCHEMA)
    error = identity_error(fit, whitener, width)
    explained = whitener.variances / whitener.total_variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            rows = len(x)
            columns = [
                batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), found))),
                np.tile(np.arange(1, found + 1, dtype=np.int32), rows),
                np.full(rows * found, whitener.n),
                np.repeat((whitener.offsets(x) ** 2).sum(axis=1), found),
                whitener.whitened(x).ravel(),
                np.tile(explained, rows),
                np.full(rows * found, error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _SCHEMA.split(", ")])

    return whole.transform(mapped, project, _SCHEMA)
