"""Token ids of a corpus as indexed binary shards.

The output is a folder of Parquet files whose rows are segments: runs of
consecutive documents with their ids as one raw little-endian payload
(16 bits an id when the vocabulary fits, else 32). Documents lie in
ascending key order over all segments. Each segment carries a minimal perfect
hash of its document keys: a key leads to its place in the payload in constant
time, and a stored fingerprint tells keys that aren't there.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.llm.batches import mapped
from finmart.llm.words import mix, word_chunks

SEGMENT_TOKENS = 1 << 20
# Words that an encoder remembers before it starts anew, words it encodes at a time, and words it joins into a line for that.
KNOWN_WORDS = 1 << 20
WORDS_AT_ONCE = 1 << 13
WORDS_IN_LINE = 1 << 8
_SCHEMA = (
    "shard int, segment int, first_key long, last_key long, start long, n_tokens long, id_bytes int,"
    " keys binary, ends binary, levels binary, slots binary, fingerprints binary, payload binary"
)


# Minimal perfect hash ----------------------------------------------------------
def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(level bitmaps, key number per slot, fingerprint per slot) for distinct int64 keys.

    Level by level, each key that is alone at its hashed bit takes that bit;
    the others go on to the next level. A key's slot is the number of set bits
    before its own, so the slots are 0..n-1 without gaps. Every level is
    twice as wide as its keys or more. Its width stands before its bits, which are 64-bit words, and
    these before the number of set bits ahead of each word, in this level and earlier ones.
    """
    left = np.arange(len(keys))
    parts: list[np.ndarray] = []
    order: list[np.ndarray] = []
    level = placed = 0
    while len(left):
        width = max(64, 1 << int(2 * len(left) - 1).bit_length())
        at = _bit(keys[left], level, width)
        alone = np.bincount(at, minlength=width)[at] == 1
        bits = np.zeros(width, np.uint8)
        bits[at[alone]] = 1
        order.append(left[alone][np.argsort(at[alone])])
        ahead = np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))
        ahead = placed + np.concatenate([[0], ahead[:-1]])
        parts += [np.array([width], "<u4"), np.packbits(bits, bitorder="little"), ahead.astype("<u4")]
        left, level, placed = left[~alone], level + 1, placed + int(alone.sum())
    slots = np.concatenate(order) if order else np.zeros(0, np.int64)
    levels = np.concatenate([p.view(np.uint8) for p in parts]) if parts else np.zeros(0, np.uint8)
    return levels, slots.astype("<u4"), _fingerprint(keys[slots])


def find_in_index(levels: bytes, slots: bytes, fingerprints: bytes, keys: np.ndarray) -> np.ndarray:
    """The number of each key in the segment, -1 for keys that it doesn't hold (but for one in 2^32).

    A key reads one word and one count per level that it reaches, two levels on average, however large the segment is.
    """
    found = np.full(len(keys), -1, np.int64)
    open_keys = np.arange(len(keys))
    at = level = 0
    while at < len(levels) and len(open_keys):
        width = int(np.frombuffer(levels, "<u4", 1, at)[0])
        words = np.frombuffer(levels, "<u8", width // 64, at + 4)
        ahead = np.frombuffer(levels, "<u4", width // 64, at + 4 + width // 8)
        bit = _bit(keys[open_keys], level, width)
        word, mask = words[bit >> 6], np.uint64(1) << (bit & 63).astype(np.uint64)
        hit = (word & mask) != 0
        found[open_keys[hit]] = ahead[bit[hit] >> 6] + np.bitwise_count(word[hit] & (mask[hit] - np.uint64(1)))
        open_keys = open_keys[~hit]
        at, level = at + 4 + width // 8 + width // 16, level + 1
    hit = np.flatnonzero(found >= 0)
    right = np.frombuffer(fingerprints, "<u4")[found[hit]] == _fingerprint(keys[hit])
    found[hit[~right]] = -1
    hit = hit[right]
    found[hit] = np.frombuffer(slots, "<u4")[found[hit]]
    return found


def _bit(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + mix(np.array([level + 1], np.uint64))) & np.uint64(width - 1)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0x5DEECE66D)) >> np.uint64(32)).astype("<u4")


# Encoding ----------------------------------------------------------------------
class WordEncoder:
    """Ids of many texts by a tokenizer that never joins text over white space.

    Each distinct word is encoded once and kept by its hash, so frequent words
    cost a table lookup. The table has a bounded size: a full one is emptied.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add distinct new words, in the order of their hashes.

        Encoding lines of words costs little more than half of encoding them one by one. A
        token belongs to the word that it starts in.
        """
        lengths = [np.zeros(0, np.int64)]
        found = [self.ids]
        for a in range(0, len(words), WORDS_AT_ONCE):
            lines = [words[i : i + WORDS_IN_LINE] for i in range(a, min(a + WORDS_AT_ONCE, len(words)), WORDS_IN_LINE)]
            encoded = self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)
            for line, tokens in zip(lines, encoded):
                ends = np.cumsum([len(word) + 1 for word in line])
                starts = np.fromiter((start for start, _ in tokens.offsets), np.int64)
                lengths.append(np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(line)))
                found.append(np.array(tokens.ids, np.uint32))
        length = np.concatenate(lengths)
        at = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate(found)
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.at = np.insert(self.at, place, at)
        self.length = np.insert(self.length, place, length)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, number of ids of each text) for runs of texts."""
        for _, _, words in word_chunks(column, fold_case=False):
            if len(self.known) > KNOWN_WORDS:
                self._forget()
            distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
            place = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), dtype=bool)
            inside = place < len(self.known)
            new[inside] = self.known[place[inside]] != distinct[inside]
            if new.any():
                self._learn(distinct[new], [words.word(i).decode("utf-8", "replace") for i in first[new]])
                place = np.searchsorted(self.known, distinct)
            at, length = self.at[place][inverse], self.length[place][inverse]
            ends = np.cumsum(length)
            take = np.repeat(at - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
            totals = np.concatenate([[0], ends])[words.first]
            yield self.ids[take], np.diff(totals)


def write_tokens(documents: DataFrame, path: str, tokenizer_json: str, end_id: int, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write the ids to ``path``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose tokens
    never span white space. ``end_id`` follows each document. A null text is
    empty. Repeated doc_ids are all written, next to each other; the index
    leads to the first. A null doc_id gets no index entry and sorts first,
    under the smallest long. Other columns are ignored; an empty table gives
    an empty folder. A document longer than a segment has a segment of its own.
    """
    # A worker keeps its copy of this over its tasks, and with it the encoder and the words that it knows.
    kept = documents.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in kept.value:
            kept.value["encoder"] = WordEncoder(kept.value["tokenizer"])
        encoder = kept.value["encoder"]
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        segment = start = held = 0

        def flush() -> pa.RecordBatch:
            nonlocal segment, start, held
            key, count, payload = np.concatenate(keys), np.concatenate(counts), np.concatenate(ids)
            distinct, first = np.unique(key, return_index=True)
            levels, slots, fingerprints = build_index(distinct)
            columns = (key.astype("<i8"), np.cumsum(count).astype("<i8"), levels, first[slots].astype("<u4"), fingerprints, payload.astype(f"<u{id_bytes}"))
            row = [shard, segment, int(key[0]), int(key[-1]), start, len(payload), id_bytes, *(c.tobytes() for c in columns)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 6]
            segment, start, held = segment + 1, start + len(payload), 0
            for x in (keys, counts, ids):
                x.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=[c.split()[0] for c in _SCHEMA.split(",")])

        for batch in batches:
            key, done = batch["doc_id"].to_numpy(), 0
            for found, count in encoder.encode(batch["text"]):
                ends = np.cumsum(count)
                keys.append(key[done : done + len(count)])
                counts.append(count + 1)
                ids.append(np.insert(found, ends, end_id))
                done, held = done + len(count), held + len(ids[-1])
                if held >= segment_tokens:
                    yield flush()
        if keys:
            yield flush()

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.transform(mapped, encode, _SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The segments under ``path``, each with ``offset``: the number of ids in all earlier segments."""
    segments = spark.read.schema(_SCHEMA).parquet(path)
    shards = segments.groupBy("shard").agg(F.min("first_key").alias("low"), F.sum("n_tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before.alias("before"))
    return segments.join(shards, "shard").withColumn("offset", F.col("before") + F.col("start")).drop("before")


def document_digests(segments: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start (ids before it), n_tokens (its end id included) and the CRC-32 of its ids as 32-bit integers.

    Every document's place comes from the index, which must hold all keys; repeated keys follow their first in order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, ends = np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["ends"], "<i8")
                first = np.searchsorted(keys, keys)
                number = find_in_index(row["levels"], row["slots"], row["fingerprints"], keys)
                if (number < 0).any():
                    raise ValueError(f"the index of a segment lacks the stored key {keys[number < 0][0]}")
                number += np.arange(len(keys)) - first
                starts, ends = np.concatenate([[0], ends[:-1]])[number], ends[number]
                ids = np.frombuffer(row["payload"], f"<u{row['id_bytes']}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(starts + row["offset"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = segments.select("keys", "ends", "levels", "slots", "fingerprints", "id_bytes", "payload", "offset")
    return columns.transform(mapped, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def fetch_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The ids of the documents with the given keys, through the index: (doc_id, ids). Keys that aren't stored give no row."""
    wanted = np.array(sorted(set(keys)), np.int64)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                near = wanted[np.searchsorted(wanted, row["first_key"]) : np.searchsorted(wanted, row["last_key"], "right")]
                number = find_in_index(row["levels"], row["slots"], row["fingerprints"], near)
                ends, ids = np.frombuffer(row["ends"], "<i8"), np.frombuffer(row["payload"], f"<u{row['id_bytes']}")
                there = number >= 0
                found = [ids[ends[i - 1] if i else 0 : ends[i]].astype(np.int64) for i in number[there]]
                yield pa.RecordBatch.from_arrays([pa.array(near[there]), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "ids"])

    if not len(wanted):
        return spark.createDataFrame([], "doc_id long, ids array<long>")
    near = spark.read.schema(_SCHEMA).parquet(path).where((F.col("last_key") >= int(wanted[0])) & (F.col("first_key") <= int(wanted[-1])))
    return near.transform(mapped, fetch, "doc_id long, ids array<long>")
