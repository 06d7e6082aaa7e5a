"""Exact top-k inner-product search by a uniform threshold in three phases.

A score is the sum of a few partial scores over groups of dimensions. First,
every task offers the best vectors of its partial score lists with their full
scores; the k-th best offer of a query is a cutoff that its answer can't fall
below. Then every task collects the vectors with at least one partial score
of the cutoff's even share: any vector that reaches the cutoff has one. Last,
these are scored in full, and those that reach the cutoff are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
# Queries that a task scores at a time, to bound its score tables.
QUERIES_AT_ONCE = 256
GROUPS = 4
SCALE = 256


def _integers(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows that take part, their integer vectors) of a column of float lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    length = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(length == width)
    taken = column.take(pa.array(rows)).flatten()
    values = taken.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    good = np.isfinite(values).all(axis=1)
    return rows[good], np.floor(SCALE * values[good])


def _partials(vectors: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Scores of each pair over each group of dimensions. Sums of products under 2^53 are exact."""
    bounds = np.linspace(0, vectors.shape[1], GROUPS + 1).astype(int)
    return [vectors[:, a:b] @ queries[:, a:b].T for a, b in zip(bounds, bounds[1:]) if b > a]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


_NAMES = ["query_id", "vec_id", "score"]
_SCHEMA = "query_id long, vec_id long, score long"


def _table(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = zip(*parts) if parts else [[np.zeros(0, np.int64)]] * 3
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], names=_NAMES)


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    context = vectors.sparkSession.sparkContext
    asked = context.broadcast((ids, queries))
    width = queries.shape[1]

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, matrix = asked.value
        for batch in batches:
            rows, values = _integers(batch["embedding"], width)
            vec_ids = batch["vec_id"].to_numpy()[rows]
            found = []
            for a in range(0, len(query_ids), QUERIES_AT_ONCE):
                partials = _partials(values, matrix[a : a + QUERIES_AT_ONCE])
                total = sum(partials)
                for q, query in enumerate(query_ids[a : a + QUERIES_AT_ONCE]):
                    lists = [np.argpartition(-p[:, q], k)[: k + 1] if len(rows) > k + 1 else np.arange(len(rows)) for p in partials]
                    top = np.unique(np.concatenate(lists))
                    top = top[vec_ids[top] != query]
                    best = top[_best(vec_ids[top], total[top, q], k)]
                    found.append((np.full(len(best), query), vec_ids[best], total[best, q]))
            yield _table(found)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    offers = vectors.mapInArrow(offer, _SCHEMA).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)
    known = {r.query_id: r.score for r in offers.collect()}
    cutoffs = context.broadcast(np.array([known.get(int(i), -np.inf) for i in ids], np.float64))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (query_ids, matrix), cutoff = asked.value, cutoffs.value
        for batch in batches:
            rows, values = _integers(batch["embedding"], width)
            vec_ids = batch["vec_id"].to_numpy()[rows]
            for a in range(0, len(query_ids), QUERIES_AT_ONCE):
                part, least = query_ids[a : a + QUERIES_AT_ONCE], cutoff[a : a + QUERIES_AT_ONCE]
                partials = _partials(values, matrix[a : a + QUERIES_AT_ONCE])
                enough = np.zeros((len(rows), len(part)), dtype=bool)
                for p in partials:
                    enough |= p >= least / len(partials)
                row, query = np.nonzero(enough)
                score = sum(p[row, query] for p in partials)
                keep = (score >= least[query]) & (vec_ids[row] != part[query])
                row, query, score = row[keep], query[keep], score[keep]
                order = np.lexsort((vec_ids[row], -score, query))
                row, query, score = row[order], query[order], score[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield _table([(part[query[first]], vec_ids[row[first]], score[first])])

    return vectors.mapInArrow(resolve, _SCHEMA).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k best vectors for each query, by the inner product of integer vectors floor(256 * x).

    Both tables have vec_id and embedding; a vector never answers a query of its
    own id. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id, and fewer than k other vectors are all returned. Vectors that
    are null, empty or hold null, NaN or infinite components take no part, nor do
    those of another length than the query. A query id given twice is answered once; a
    vector stored twice answers twice. Queries are
    handled in blocks of bounded size, each compared with all vectors.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id IS NOT NULL")
    queries = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id IS NOT NULL AND size(embedding) > 0")
    answers = spark.createDataFrame([], _SCHEMA + ", rank int")
    for width, count in queries.groupBy(F.size("embedding")).count().collect():
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            mine = queries.where((F.size("embedding") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            table = mine.dropDuplicates(["vec_id"]).toArrow().combine_chunks()
            if not table.num_rows:
                continue
            rows, matrix = _integers(table["embedding"], width)
            if len(rows):
                answers = answers.unionByName(_search(vectors, table["vec_id"].to_numpy()[rows], matrix, k))
    return answers.select("query_id", "rank", "vec_id", "score")
