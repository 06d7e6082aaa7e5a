"""Finding benchmark items in training texts, edited copies included.

Every item is known by its rarest pairs of neighbouring words (seeds), counted over the
whole corpus. Where a text holds a seed, the words around it are aligned with the
item by the Smith-Waterman algorithm, so changed, dropped and added words lower the
score but don't hide the copy; case and punctuation don't count. Each point that a copy
loses breaks at most one pair, so an item has one seed more than a copy may lose
points, and a copy always holds one of them. Frequent phrases seldom are seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.batches import mapped
from finmart.llm.words import Words, gram_hashes, plain_word_chunks

SEED_WORDS = 2
LEAST_SCORE = 0.5
# An item longer than a block has a block of its own.
ITEM_BLOCK_BYTES = 8 << 20
# Windows are aligned so many words at a time; a longer window is aligned alone.
WINDOW_WORDS = 1 << 20
# Pairs of a seed's place in a text and an item that has it, looked at together.
HITS_AT_ONCE = 1 << 18


class _Items:
    """A block of benchmark items as word hashes."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        [(_, _, words)] = plain_word_chunks(pa.array(texts, pa.string()), 2 * ITEM_BLOCK_BYTES)
        self.ids = np.array(ids, np.int64)
        self.hash, self.first = words.hash, words.first
        grams = gram_hashes(words.hash, SEED_WORDS)
        start = np.arange(len(grams))
        inside = words.text[: len(grams)] == words.text[len(words.text) - len(grams) :]
        self.gram, self.item = grams[inside], words.text[: len(grams)][inside]
        self.place = start[inside] - self.first[self.item]
        self.distinct = np.unique(self.gram)

    def seeds(self, times: np.ndarray, least_score: float) -> np.ndarray:
        """Which grams are seeds: each item's rarest, given how often each distinct gram occurs, earlier ones first among equals."""
        often = times[np.searchsorted(self.distinct, self.gram)]
        order = np.lexsort((self.place, often, self.item))
        item = self.item[order]
        length = np.diff(self.first)[item]
        may_lose = length - np.ceil(least_score * length).astype(np.int64)
        return order[np.arange(len(order)) - np.searchsorted(item, item) <= may_lose]


def _among(distinct: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the sorted distinct values, whether it is there) of each gram."""
    if not len(distinct):
        return np.zeros(len(grams), np.int64), np.zeros(len(grams), dtype=bool)
    # A small table of the top bits rules nearly all grams out.
    marks = np.zeros(1 << 20, dtype=bool)
    marks[(distinct >> np.uint64(44)).astype(np.int64)] = True
    hit = marks[(grams >> np.uint64(44)).astype(np.int64)]
    at = np.zeros(len(grams), np.int64)
    some = np.flatnonzero(hit)
    at[some] = np.minimum(np.searchsorted(distinct, grams[some]), len(distinct) - 1)
    hit[some] = distinct[at[some]] == grams[some]
    return at, hit


def _gram_counts(distinct, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's texts hold each of the distinct grams."""
    total = np.zeros(len(distinct.value), np.int64)
    for batch in batches:
        for _, _, words in plain_word_chunks(batch["text"]):
            at, hit = _among(distinct.value, gram_hashes(words.hash, SEED_WORDS))
            total += np.bincount(at[hit], minlength=len(total))
    there = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(total[there])], names=["gram", "times"])


def _shared(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How many of an item's words each row of windows holds anywhere: no alignment scores more."""
    distinct, times = np.unique(item, return_counts=True)
    at = np.minimum(np.searchsorted(distinct, windows), len(distinct) - 1)
    row, column = np.nonzero(distinct[at] == windows)
    there = np.zeros((len(windows), len(distinct)), dtype=bool)
    there[row, at[row, column]] = True
    return there @ times


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of an item's words with each row of windows: (score, start, end).

    Smith-Waterman with 1 for an equal word and -1 for a changed, missing or
    added one. One table row is computed at a time for all windows; a cell holds
    its score and, in the lower bits, where its alignment starts.
    """
    n, width = windows.shape
    one = np.int64(1) << 32
    columns = np.arange(width, dtype=np.int64)
    fresh = np.broadcast_to(columns + 1, (n, width))
    row = fresh
    best, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for word in item:
        before = np.concatenate([np.zeros((n, 1), np.int64), row[:, :-1]], axis=1)
        cell = np.maximum(np.where(windows == word, before + one, before - one), row - one)
        cell = np.maximum.accumulate(cell + columns * one, axis=1) - columns * one
        row = np.where(cell >= one, cell, fresh)
        at = row.argmax(axis=1)
        top = row[np.arange(n), at]
        better = (top >> 32) > (best >> 32)
        best, end = np.where(better, top, best), np.where(better, at + 1, end)
    return best >> 32, best & np.int64(0xFFFFFFFF), end


def _aligned(
    words: Words, item: np.ndarray, text: np.ndarray, begin: np.ndarray, item_words: np.ndarray, item_first: np.ndarray, least_score: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For items that may begin at given words of texts: (item, scores, texts, first words, ends) of those that reach the score."""
    length = np.diff(item_first)[item]
    # Hits near each other share a window of the item's length and half as much on either side.
    slot = (begin - words.first[text]) // np.maximum(length // 2, 1)
    by_item = np.argsort(item, kind="stable")
    for mine in np.split(by_item, np.flatnonzero(np.diff(item[by_item])) + 1) if len(item) else []:
        i, m = item[mine[0]], int(length[mine[0]])
        least = max(least_score * m, SEED_WORDS)
        spots = np.unique(np.stack([text[mine], slot[mine]], axis=1), axis=0)
        width = 2 * m + m // 2 + 2
        item_hash = item_words[item_first[i] : item_first[i + 1]]
        some = max(1, WINDOW_WORDS // width)
        for part in (spots[a : a + some] for a in range(0, len(spots), some)):
            first = words.first[part[:, 0]]
            low = first + part[:, 1] * max(m // 2, 1) - m // 2
            places = low[:, None] + np.arange(width)
            inside = (places >= first[:, None]) & (places < words.first[part[:, 0] + 1][:, None])
            windows = np.where(inside, words.hash[np.clip(places, 0, len(words.hash) - 1)], np.uint64(0))
            near = np.flatnonzero(_shared(item_hash, windows) >= least)
            if len(near):
                score, start, end = align(item_hash, windows[near])
                good = np.flatnonzero(score >= least)
                offset = (low - first)[near[good]]
                if len(good):
                    yield i, score[good] / m, part[near[good], 0], offset + start[good], offset + end[good]


def contaminated(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Copies of benchmark items in training texts.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns a row for each document and item whose
    alignment score reaches ``least_score`` times the item's words: doc_id,
    item_id, score (1 for a full copy), start_word and end_word (the words of
    the document that match, end excluded). Of several copies in a document the
    best counts, the first among equals. Null or blank texts and items of one word
    match nothing, and of an item both words must match if it has two. Repeated rows give one row. Items are
    handled in blocks of bounded size, each compared with the whole corpus.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, score double, start_word int, end_word int"
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL AND item_id IS NOT NULL").distinct()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BLOCK_BYTES)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if rows:
            items = _Items([r[0] for r in rows], [r[1] for r in rows])
            found = found.unionByName(_copies(documents, items, least_score, schema))
    best = F.max_by(F.struct("score", "start_word", "end_word"), F.struct("score", -F.col("start_word"), -F.col("end_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _copies(documents: DataFrame, items: _Items, least_score: float, schema: str) -> DataFrame:
    context = documents.sparkSession.sparkContext
    distinct = context.broadcast(items.distinct)
    counted = documents.select("text").transform(mapped, lambda batches: _gram_counts(distinct, batches), "gram int, times long")
    times = np.zeros(len(items.distinct), np.int64)
    for gram, n in counted.groupBy("gram").agg(F.sum("times")).toLocalIterator():
        times[gram] = n
    seeds = items.seeds(times, least_score)
    order = seeds[np.argsort(items.gram[seeds], kind="stable")]
    model = context.broadcast((items.gram[order], items.item[order], items.place[order], items.hash, items.first, items.ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, item_of, place, item_words, item_first, item_ids = model.value
        seed, seed_first = np.unique(gram, return_index=True)
        seed_count = np.diff(np.append(seed_first, len(gram)))
        for batch in batches:
            for row, _, words in plain_word_chunks(batch["text"]):
                at, hit = _among(seed, gram_hashes(words.hash, SEED_WORDS))
                where = np.flatnonzero(hit)
                where = where[words.text[where] == words.text[where + SEED_WORDS - 1]]
                # A hit for each item that has the seed, as the word where the item would start.
                hits = np.cumsum(seed_count[at[where]])
                cuts = np.searchsorted(hits, np.arange(HITS_AT_ONCE, hits[-1], HITS_AT_ONCE)) if len(hits) else []
                for some in np.split(where, cuts):
                    many = seed_count[at[some]]
                    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    entry = np.repeat(seed_first[at[some]], many) + nth
                    begin = np.repeat(some, many) - place[entry]
                    for i, score, text, start, end in _aligned(words, item_of[entry], np.repeat(words.text[some], many), begin, item_words, item_first, least_score):
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch["doc_id"].take(pa.array(row + text)),
                                pa.array(np.full(len(text), item_ids[i])),
                                pa.array(score),
                                pa.array(start.astype(np.int32)),
                                pa.array(end.astype(np.int32)),
                            ],
                            names=["doc_id", "item_id", "score", "start_word", "end_word"],
                        )

    return documents.transform(mapped, search, schema)
