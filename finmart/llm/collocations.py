"""Phrases of two and three words that occur together more often than their parts suggest.

Phrases are counted length by length. The most frequent units of a length are
numbered by rank, and pairs of a ranked left part and a ranked last word are
counted in tiles: dense squares of counters that a task addresses directly.
All other pairs are counted as sorted coordinates. Frequent pairs are then ranked
anew and are the left parts of the three-word phrases. A phrase is only counted
where all of its shorter phrases may be frequent, which a bitmap of fixed size tells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.batches import mapped
from finmart.llm.stored import stored
from finmart.llm.words import chunks, mix, split_words, text_buffer

LEAST_COUNT = 10
PHRASES_PER_LANGUAGE = 2000
# A longer phrase that holds at least this percentage of a phrase's occurrences replaces it.
REPLACED_PERCENT = 50

RANKED_UNITS = 4096
TILE = 1024
FILTER_BITS = 1 << 26
_PAIRS_AT_ONCE = 1 << 20
_TEXT_AT_ONCE = 1 << 20

# ".,;:!?" end a piece like line ends do.
_PIECES = np.arange(256, dtype=np.uint8)
_PIECES[list(b".,;:!?")] = 0x0A
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about a megabyte of text at a time, as a word takes many times its length to work on."""
    for batch in batches:
        for at, to, _, _ in chunks(batch["text"], _TEXT_AT_ONCE):
            yield batch.slice(at, to - at)


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], pa.Array], np.ndarray]:
    """(word keys, whether each word's successor is in its piece, function for words' texts, language number per word).

    A key is a 64-bit hash of the word and its text's language.
    """
    data, offsets = text_buffer(batch["text"])
    data = _PIECES[data]
    words = split_words(data, offsets)
    breaks = np.concatenate([[0], np.cumsum((data >= 0x0A) & (data <= 0x0D), dtype=np.int32)])
    joined = np.zeros(len(words.start), dtype=bool)
    joined[:-1] = (words.text[1:] == words.text[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]])
    languages = batch["lang"].dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in languages.dictionary.to_pylist()], np.uint64)
    language = languages.indices.to_numpy()[words.text]
    keys = mix(words.hash + salts[language]).view(np.int64) if len(language) else np.zeros(0, np.int64)

    def texts(at: np.ndarray) -> pa.Array:
        length = words.end[at] - words.start[at]
        ends = np.cumsum(length)
        taken = _LOWER[data[np.repeat(words.start[at] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(taken)).cast(pa.string())

    return keys, joined, texts, language


def _word_counts(texts: DataFrame, least: int) -> DataFrame:
    """(word, lang, text, a) of words with at least ``least`` occurrences, and for each language a row without text that counts all words."""
    schema = "word long, lang string, text string, a long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            keys, _, text, language = _words(batch)
            distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
            names = batch["lang"].dictionary_encode().dictionary
            totals = np.bincount(language, minlength=len(names))
            columns = [
                pa.array(np.concatenate([distinct, np.zeros(len(names), np.int64)])),
                pa.concat_arrays([names.take(pa.array(language[first])), names]),
                pa.concat_arrays([text(first), pa.nulls(len(names), pa.string())]),
                pa.array(np.concatenate([n, totals])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "lang", "text", "a"])

    counted = texts.transform(mapped, count, schema).groupBy("word", "lang", "text").agg(F.sum("a").alias("a"))
    return stored(counted.where((F.col("a") >= least) | F.col("text").isNull()), "words")


def _unit(words: list[np.ndarray]) -> np.ndarray:
    """One number for each run of words; ``_unit_column`` computes the same."""
    key = words[0].view(np.uint64)
    for word in words[1:]:
        key = (key << np.uint64(17) | key >> np.uint64(47)) ^ word.view(np.uint64)
    return key


def _unit_column(names: list[str]) -> str:
    key = names[0]
    for name in names[1:]:
        key = f"((shiftleft({key}, 17) | shiftrightunsigned({key}, 47)) ^ {name})"
    return key


@dataclass
class _Units:
    """What tasks know of the frequent phrases of one length: a bitmap of all and the ranks of the most frequent."""

    bits: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    words: np.ndarray

    def may_hold(self, words: list[np.ndarray]) -> np.ndarray:
        at = (_unit(words) & np.uint64(64 * len(self.bits) - 1)).astype(np.int64)
        return self.bits[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) == 1

    def rank(self, words: list[np.ndarray]) -> np.ndarray:
        """Each phrase's rank, -1 for those without."""
        if not len(self.keys):
            return np.full(len(words[0]), -1)
        key = _unit(words)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        ranks = self.ranks[at]
        same = self.keys[at] == key
        for i, word in enumerate(words):
            same &= self.words[ranks, i] == word
        return np.where(same, ranks, -1)


def _known_units(phrases: DataFrame, names: list[str], ranked: int, filter_bits: int) -> _Units:
    place = phrases.select(F.expr(f"{_unit_column(names)} & {filter_bits - 1}").alias("place"))
    set_bits = place.groupBy(F.expr("shiftright(place, 6)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow()
    bits = np.zeros(filter_bits // 64, np.uint64)
    bits[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    top = phrases.orderBy(F.desc("a"), *names).limit(ranked).select(*names).toArrow()
    words = np.column_stack([top[n].to_numpy() for n in names]).astype(np.int64)
    keys = _unit([np.ascontiguousarray(words[:, i]) for i in range(len(names))])
    ranks = np.argsort(keys)
    return _Units(bits, keys[ranks], ranks, words)


class _Tiles:
    """Counts of pairs of ranks, in dense squares of ``side`` x ``side`` counters."""

    def __init__(self, side: int) -> None:
        self.side = side
        self.tiles: dict[int, np.ndarray] = {}
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        tile = (left // self.side << 16) + right // self.side
        self.waiting.append((tile * self.side + left % self.side) * self.side + right % self.side)
        self.held += len(left)
        if self.held >= _PAIRS_AT_ONCE:
            self.count()

    def count(self) -> None:
        codes = np.sort(np.concatenate(self.waiting)) if self.waiting else np.zeros(0, np.int64)
        size = self.side**2
        for tile in np.unique(codes // size):
            a, b = np.searchsorted(codes, [tile * size, (tile + 1) * size])
            counts = np.bincount(codes[a:b] - tile * size, minlength=size).astype(np.uint32)
            self.tiles[tile] = self.tiles[tile] + counts if tile in self.tiles else counts
        self.waiting, self.held = [], 0

    def counted(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(left ranks, right ranks, counts) of each tile."""
        self.count()
        for tile, counts in self.tiles.items():
            code = np.flatnonzero(counts)
            down, across = divmod(int(tile), 1 << 16)
            yield down * self.side + code // self.side, across * self.side + code % self.side, counts[code].astype(np.int64)


def _coordinates(words: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Different phrases and their counts; a phrase may come twice, its counts add up."""
    order = np.argsort(mix(_unit(words)), kind="stable")
    words = [w[order] for w in words]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([w[1:] != w[:-1] for w in words], axis=0)
    first = np.flatnonzero(new)
    return [w[first] for w in words], np.diff(np.append(first, len(order)))


def _phrase_counts(texts: DataFrame, words: _Units, shorter: _Units, length: int, least: int, tile: int) -> DataFrame:
    """(w1 .. w<length>, a) of all phrases with at least ``least`` occurrences."""
    names = [f"w{i + 1}" for i in range(length)]
    context = texts.sparkSession.sparkContext
    known = context.broadcast((words, shorter))

    def rows(columns: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, counts)], names=[*names, "a"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_words, left_parts = known.value
        tiles = _Tiles(tile)
        for batch in _parts(batches):
            keys, joined, _, _ = _words(batch)
            size = max(0, len(keys) - length + 1)
            whole = np.all([joined[i : i + size] for i in range(length - 1)], axis=0) & True
            may = left_parts.may_hold([keys[i : len(keys) - length + 2 + i] for i in range(length - 1)]) if size else whole
            at = np.flatnonzero(whole & may[:size] & may[1 : size + 1]) if size else np.zeros(0, np.int64)
            phrase = [keys[at + i] for i in range(length)]
            left, right = left_parts.rank(phrase[:-1]), last_words.rank(phrase[-1:])
            ranked = (left >= 0) & (right >= 0)
            tiles.add(left[ranked], right[ranked])
            yield rows(*_coordinates([p[~ranked] for p in phrase]))
        for left, right, counts in tiles.counted():
            yield rows([*left_parts.words[left].T, last_words.words[right, 0]], counts)

    schema = ", ".join(f"{n} long" for n in [*names, "a"])
    counted = texts.transform(mapped, count, schema).groupBy(*names).agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    return stored(counted, "phrases")


def _score(a: str, left: str, right: str) -> str:
    """floor(1000000 * a * a / (left * right)) in whole numbers of up to 38 digits."""
    wide = "CAST({} AS decimal(19, 0))".format
    return f"(({wide(a)} * {wide(a)} * 1000000) DIV ({wide(left)} * {wide(right)}))"


def collocations(
    documents: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES_PER_LANGUAGE, ranked: int = RANKED_UNITS, tile: int = TILE, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """The best phrases of two and three words of each language in ``documents`` (text, lang).

    Texts are split into pieces at ``.,;:!?`` and line ends, pieces into words at
    blanks and tabs; A-Z are lower-cased. A phrase with ``a`` occurrences, at least
    ``least``, is cut in two where floor(1000000 * a * a / (l * r)) is lowest, with l
    and r the occurrences of both parts; that is its score. A phrase goes when a longer one
    holds it at least half of the time. Returns the first ``most`` of each language: lang, rank,
    phrase, a, l, r, n (all words of the language) and score, ties by larger a, then by phrase. A null
    text is empty, a null lang is ``und``; repeated documents count each time; other columns are ignored.
    ``ranked`` units of a length are counted in squares of ``tile`` counters a side, and the
    bitmap of frequent phrases has ``filter_bits``, a power of two; they change the speed, not the result.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = _word_counts(texts, least)
    words = counted.where("text IS NOT NULL")
    known_words = _known_units(words, ["word"], ranked, filter_bits)
    pairs = _phrase_counts(texts, known_words, known_words, 2, least, tile)
    triples = _phrase_counts(texts, known_words, _known_units(pairs, ["w1", "w2"], ranked, filter_bits), 3, least, tile)

    first = words.select(F.col("word").alias("w1"), "lang", F.col("text").alias("t1"), F.col("a").alias("f1"))
    second = words.select(F.col("word").alias("w2"), F.col("text").alias("t2"), F.col("a").alias("f2"))
    pairs = stored(pairs.join(first, "w1").join(second, "w2"), "pairs")
    ends = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23"), F.col("t2").alias("t3"), F.col("f2").alias("f3"))
    starts = pairs.select("w1", "w2", "lang", "t1", "t2", "f1", F.col("a").alias("f12"))
    whole = triples.join(starts, ["w1", "w2"]).join(ends, ["w2", "w3"])
    cuts = whole.withColumns({"early": F.expr(_score("a", "f1", "f23")), "late": F.expr(_score("a", "f12", "f3"))})
    long = cuts.select(
        "lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a",
        F.expr("IF(early <= late, f1, f12) AS l"), F.expr("IF(early <= late, f23, f3) AS r"), F.least("early", "late").alias("score"),
    )
    inside = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    left = pairs.join(inside, ["w1", "w2"], "left").where(f"longer IS NULL OR 100 * longer < {REPLACED_PERCENT} * a")
    short = left.select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"), F.expr(_score("a", "f1", "f2")).alias("score"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = short.unionByName(long).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    sizes = counted.where("text IS NULL").select("lang", F.col("a").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
