"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases where its own characters say so: deterministic coin
tossing gives every symbol one of a few labels that depends on a handful
of symbols before it, and a phrase begins at each label that is higher than both
neighbours. A phrase's name is a hash of its symbols; the names are the symbols of
the next level, with phrases about three times as long. Equal passages therefore have
equal phrases inside, wherever they stand in their texts. The fingerprint is a
sketch of the set of phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.batches import mapped
from finmart.llm.stored import stored
from finmart.llm.words import mix

LEVELS = (2, 3)
SLOTS = 128
RUN_BYTES = 1 << 19

_BYTE_NAME = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(2001, 2033, dtype=np.uint64)) | np.uint64(1)


def _tossed(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """2 * i + b for each symbol, with i the lowest bit in which it differs from the one before and b that bit's value.

    Neighbours that differ get labels that differ. ``first`` are the places where texts begin.
    """
    other = np.empty_like(symbols)
    other[1:] = symbols[:-1]
    other[first] = ~symbols[first]
    apart = symbols ^ other
    lowest = apart & (~apart + symbols.dtype.type(1))
    bit = np.bitwise_count(lowest - symbols.dtype.type(1))
    return (2 * bit + ((symbols & lowest) != 0)).astype(np.uint8)


def _next_level(symbols: np.ndarray, names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases of ``symbols`` and the text of each; ``names`` are the symbols' own."""
    new = np.ones(len(symbols), dtype=bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(symbols)))
    label, names, text = symbols[start], names[start], text[start]
    repeated = np.flatnonzero(length > 1)  # a run of one symbol counts as a symbol of its own
    names[repeated] = mix(names[repeated] + length[repeated].astype(np.uint64))

    begins = np.ones(len(text), dtype=bool)
    begins[1:] = text[1:] != text[:-1]
    first = np.flatnonzero(begins)
    for _ in range(4):  # 64 bits, then labels under 128, 14, 8 and 6
        label = _tossed(label, first)
    begins[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~begins[2:]
    start = np.flatnonzero(begins)
    place = np.arange(len(text)) - np.repeat(start, np.diff(np.append(start, len(text))))
    return mix(np.add.reduceat(names * _PLACE[place % len(_PLACE)], start)), text[start]


def sketches(texts: list[bytes], levels: tuple[int, ...] = LEVELS, slots: int = SLOTS) -> np.ndarray:
    """A row of ``slots`` bytes for each text.

    Every phrase of the given levels falls into a slot by its name and by how often it
    came before in its text; a slot holds a byte of the smallest name, 0 without any.
    """
    found = np.zeros(len(texts) * slots, np.uint8)
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    if len(symbols):
        names, text, taken = _BYTE_NAME[symbols], np.repeat(np.arange(len(texts)), [len(t) for t in texts]), []
        for level in range(1, max(levels) + 1):
            names, text = _next_level(symbols, names, text)
            symbols = names
            if level in levels:
                taken.append((text.astype(np.uint64) << np.uint64(40)) | names >> np.uint64(24))
        phrases = np.sort(np.concatenate(taken))
        first = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
        times = np.arange(len(phrases)) - np.repeat(first, np.diff(np.append(first, len(phrases))))
        name = mix((phrases & np.uint64((1 << 40) - 1)) + (times.astype(np.uint64) << np.uint64(40)))
        slot = (phrases >> np.uint64(40)) * np.uint64(slots) + name % np.uint64(slots)
        ranked = np.sort(slot << np.uint64(32) | name >> np.uint64(32))
        slot = (ranked >> np.uint64(32)).astype(np.int64)
        lowest = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        found[slot[lowest]] = (ranked[lowest] & np.uint64(0xFFFFFFFF)) % np.uint64(255) + np.uint64(1)
    return found.reshape(-1, slots)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of phrases that two texts have in common, row by row: 2 * common / (first + second), from 0 to 1."""
    used = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    return np.where(used > 0, 2 * same / np.maximum(used + same, 1), 1.0)


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _sketched(texts: list[bytes]) -> np.ndarray:
    """``sketches`` of many texts, about half a megabyte at a time."""
    ends = np.cumsum([len(t) for t in texts])
    borders = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + RUN_BYTES, RUN_BYTES), "right"))
    return np.concatenate([sketches(texts[a:b]) for a, b in zip([0, *borders], [*borders, len(texts)]) if b > a])


def _compared(ids: list[int | None], texts: list[bytes], following: list[bytes], own: np.ndarray, others: np.ndarray) -> list[pa.Array]:
    """The result's columns for ``texts`` with the sketches ``own``, each with the text that follows it and that one's sketch."""
    edited, chars = [], []
    for text, other in zip(texts, following):
        plain, new = text.decode("utf-8", "surrogateescape"), other.decode("utf-8", "surrogateescape")
        part = len(plain) // 4
        chars.append(len(plain))
        edited.append((plain[: len(plain) - part] + new[:part]).encode("utf-8", "surrogateescape"))
    changed = _sketched(edited)
    return [
        pa.array(ids, pa.int64()),
        pa.array(chars, pa.int64()),
        pa.array([sha256(e).hexdigest() for e in edited]),
        pa.array([row.tobytes() for row in own]),
        pa.array([row.tobytes() for row in changed]),
        pa.array(likeness(own, changed)),
        pa.array(likeness(own, others)),
    ]


def fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every whole text in ``documents`` (doc_id, text) and of an edited version of it.

    The edited text has its last quarter of characters (rounded down) replaced by
    as many first ones, or all, of the next document by ascending doc_id; after the last
    comes the first. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint and how
    alike the document's fingerprint is to that of the edited text (near_edited) and of the next document
    (near_next), from 0 to 1. Equal texts have equal fingerprints; two empty ones are alike. A null text is
    empty. A null doc_id comes first, and documents with the same id are ordered by a hash
    of their text. Other columns are ignored; an empty table gives no rows.

    Texts are compressed, sorted over all tasks and compared as they pass by; only the
    last document of a task waits for the first of the next task.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = pa.array([packer.compress(t.as_buffer()) for t in batch["text"].cast(pa.binary())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["tie"], packed], names=["doc_id", "tie", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        task = TaskContext.get().partitionId()

        def rows(columns: list[pa.Array], edge: int = 0, packed: bytes | None = None) -> pa.RecordBatch:
            n = len(columns[0])
            more = [pa.array([task] * n, pa.int32()), pa.array([edge] * n, pa.int32()), pa.array([packed] * n, pa.binary())]
            return pa.RecordBatch.from_arrays(columns + more, names=names)

        def alone(doc_id: int | None) -> list[pa.Array]:
            return [pa.array([doc_id], pa.int64()), *[pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64())]]

        ids: list[int | None] = []
        texts: list[bytes] = []
        own = np.zeros((0, SLOTS), np.uint8)
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is None:
                yield rows(alone(None), 1, batch["packed"][0].as_py())
            last = batch["packed"][-1].as_py()
            new = [unpacker.decompress(p.as_buffer()) for p in batch["packed"]]
            ids, texts, own = ids + batch["doc_id"].to_pylist(), texts + new, np.concatenate([own, _sketched(new)])
            if len(texts) > 1:
                yield rows(_compared(ids[:-1], texts[:-1], texts[1:], own[:-1], own[1:]))
            ids, texts, own = ids[-1:], texts[-1:], own[-1:]
        if last is not None:
            yield rows(alone(ids[0]), 2, last)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            if batch.num_rows:
                texts, following = ([unpacker.decompress(p.as_buffer()) for p in batch[c]] for c in ("packed", "following"))
                yield pa.RecordBatch.from_arrays(_compared(batch["doc_id"].to_pylist(), texts, following, _sketched(texts), _sketched(following)), names=names[:7])

    names = [c.split()[0] for c in _RESULT.split(", ")] + ["task", "edge", "packed"]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    packed = texts.select("doc_id", F.xxhash64("text").alias("tie"), "text").transform(mapped, pack, "doc_id long, tie long, packed binary")
    ordered = packed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "packed")
    found = stored(ordered.transform(mapped, compare, f"{_RESULT}, task int, edge int, packed binary"), "fingerprints")

    firsts = found.where("edge = 1").select(F.col("task").alias("next"), F.col("packed").alias("following"))
    # One row per task, without its text.
    tasks = found.where("edge = 1").select("task", F.coalesce(F.lead("task").over(Window.orderBy("task")), F.min("task").over(Window.partitionBy())).alias("next"))
    lasts = found.where("edge = 2").select("doc_id", "task", "packed").join(tasks, "task").join(firsts, "next")
    edges = lasts.select("doc_id", "packed", "following").transform(mapped, close, _RESULT)
    whole = found.where("edge = 0").select(edges.columns).unionByName(edges)
    return whole.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
