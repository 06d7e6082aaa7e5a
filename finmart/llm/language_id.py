"""Language identification by nearest centroid.

A text is the TF-IDF vector of its hashed byte n-grams. Each language has a few
centroids, found by clustering labelled texts; a text gets the language of the
centroid with the highest cosine and is rejected when even that one is far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.batches import mapped
from finmart.llm.words import chunks, letters_only, mix

FEATURES = 4096
SAMPLE_PER_LANGUAGE = 500
CENTROIDS_PER_LANGUAGE = 4
LEAST_COSINE = 0.15
# Texts with fewer n-grams can't come as near to a centroid: their limit is lower in proportion.
FULL_LENGTH = 400
UNKNOWN = "und"

_FACTORS = mix(np.arange(501, 504, dtype=np.uint64)) | np.uint64(1)
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def gram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of counts of hashed byte pairs and triples, for runs of texts that fit in memory.

    Case, digits and punctuation don't count; a run of them is one blank.
    """
    for _, _, data, offsets in chunks(pc.utf8_lower(column)):
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for a in range(0, len(offsets) - 1, 256):
            b = min(a + 256, len(offsets) - 1)
            part = slice(offsets[a], offsets[b])
            folded = letters_only(data[part])
            once = np.ones(len(folded), dtype=bool)
            once[1:] = (folded[1:] != 0x20) | (folded[:-1] != 0x20)
            folded, row = folded[once].astype(np.uint64), text[part][once] - a
            counts = np.zeros((b - a) * FEATURES, np.int64)
            for n in (2, 3):
                m = len(folded) - n + 1
                if m <= 0:
                    continue
                value = sum(folded[i : i + m] * _FACTORS[i] for i in range(n)) + np.uint64(n)
                slot = ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 12)).astype(np.int64)
                within = row[:m] == row[n - 1 :]
                counts += np.bincount((row[:m] * FEATURES + slot)[within], minlength=len(counts))
            yield counts.reshape(b - a, FEATURES)


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    found = []
    for _, _, data, offsets in chunks(column):
        ascii_letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])
        there = np.diff(ascii_letters[offsets]) > 0
        for i in np.flatnonzero(~there):
            there[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
        found.append(there)
    return np.concatenate(found) if found else np.zeros(0, dtype=bool)


@dataclass
class Centroids:
    languages: list[str]  # of each centroid
    vectors: np.ndarray  # unit rows
    idf: np.ndarray


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Up to k unit centroids of unit rows by spherical k-means, started from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(20):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Centroids:
    """Centroids from ``labelled`` (text, lang).

    Learns from about ``per_language`` different texts of each language, chosen by
    the hash of the text; copies of a text count once, and rows without text or
    language teach nothing.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    shares = {lang: min(1.0, per_language / n) for lang, n in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect()}
    if not shares:
        return Centroids([], np.zeros((0, FEATURES)), np.ones(FEATURES))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).distinct()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for counts in gram_counts(batch["text"]):
                rows = [np.minimum(c, 65535).astype("<u2").tobytes() for c in counts]
                yield pa.RecordBatch.from_arrays([batch["lang"].slice(done, len(rows)), pa.array(rows, pa.binary())], names=["lang", "counts"])
                done += len(rows)

    sample = sorted(tuple(r) for r in chosen.transform(mapped, vectors, "lang string, counts binary").collect())
    langs = np.array([lang for lang, _ in sample])
    counts = np.frombuffer(b"".join(c for _, c in sample), "<u2").reshape(-1, FEATURES).astype(np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    names, centres = [], []
    for lang in sorted(set(langs)):
        found = _cluster(_unit(counts[langs == lang] * idf), CENTROIDS_PER_LANGUAGE)
        names += [str(lang)] * len(found)
        centres.append(found)
    return Centroids(names, np.vstack(centres) if centres else np.zeros((0, FEATURES)), idf)


def identify(documents: DataFrame, centroids: Centroids, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Add lang_pred, score and accepted to ``documents`` (doc_id, text), of which only these two columns are kept.

    score is the cosine with the nearest centroid, 0 to 1. accepted is false
    when it is under ``least_cosine`` (less for texts of a few words) or there is no language to tell: a text
    that is null or has no letter is ``und`` with score 0, and so is any text
    when nothing was learned. Ties go to the language first in the alphabet.
    """
    model = documents.sparkSession.sparkContext.broadcast((centroids.languages, centroids.vectors.T.astype(np.float64), centroids.idf))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, idf = model.value
        for batch in batches:
            names: list[str] = []
            scores: list[np.ndarray] = []
            limits: list[np.ndarray] = [np.zeros(0)]
            for counts in gram_counts(batch["text"]):
                limits.append(least_cosine * np.minimum(1, counts.sum(axis=1) / FULL_LENGTH))
                if languages:
                    cosine = _unit(counts * idf) @ weights
                    names += [languages[i] for i in cosine.argmax(axis=1)]
                    scores.append(np.clip(cosine.max(axis=1), 0, 1))
                else:
                    names += [UNKNOWN] * len(counts)
                    scores.append(np.zeros(len(counts)))
            known = has_letter(batch["text"]) & (np.array(names) != UNKNOWN)
            score = np.where(known, np.concatenate(scores) if scores else 0, 0)
            named = [n if k else UNKNOWN for n, k in zip(names, known)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(named, pa.string()), pa.array(score, pa.float64()), pa.array(known & (score >= np.concatenate(limits)))],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.transform(mapped, predict, "doc_id long, lang_pred string, score double, accepted boolean")
