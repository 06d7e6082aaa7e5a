"""Vectorised words and word n-grams of Arrow text columns.

Words are the longest runs of bytes other than the six ASCII white-space
characters, with A-Z lower-cased unless asked otherwise. Every word and n-gram is known by a 64-bit
hash, so a task handles millions of words with a few numpy calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_SPACES = np.array([0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[_SPACES] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One odd value per byte; white space counts as nothing.
_CASED_VALUE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_CASED_VALUE[_SPACES] = 0
_BYTE_VALUE = _CASED_VALUE[_LOWER]
_GRAM_FACTOR = mix(np.arange(1001, 1033, dtype=np.uint64)) | np.uint64(1)


class _Powers:
    """Powers of the hash base and of its inverse, computed once per process as far as needed."""

    def __init__(self) -> None:
        self.tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __reduce__(self):
        return _Powers, ()

    def up_to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            made = []
            for base in (_BASE, _INVERSE):
                steps = np.full(1 << int(n - 1).bit_length(), base, np.uint64)
                steps[0] = 1
                made.append(np.cumprod(steps, dtype=np.uint64))
            self.tables = tuple(made)
        return self.tables


_POWERS = _Powers()


@dataclass
class Words:
    """The words of some consecutive texts.

    ``data`` holds the texts' bytes as they are; word i is
    ``data[start[i]:end[i]]`` and belongs to text ``text[i]``. The words of
    text t are ``first[t]`` up to ``first[t + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(from row, to row, bytes, offsets) of runs of texts of about ``most`` bytes; a longer text is its own run."""
    data, offsets = text_buffer(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    n = len(data)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    if len(start):
        power, inverse = _POWERS.up_to(n)
        value = np.add.reduceat((_BYTE_VALUE if fold_case else _CASED_VALUE)[data] * power[:n], start)
        hashes = mix(value * inverse[start])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, start, end, text, first, hashes)


def word_chunks(column: pa.Array, most: int = CHUNK_BYTES, fold_case: bool = True) -> Iterator[tuple[int, int, Words]]:
    """(from row, to row, words) over a whole text column, a bounded number of bytes at a time."""
    for at, to, data, offsets in chunks(column, most):
        yield at, to, split_words(data, offsets, fold_case)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of n consecutive words, over text borders too."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:m] * _GRAM_FACTOR[0]
    for i in range(1, n):
        total = total + hashes[i : i + m] * _GRAM_FACTOR[i]
    return mix(total + np.uint64(n))


def shingle_sets(words: Words, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct n-word shingles, sorted; a shorter text is one shingle, one without words has none."""
    grams = gram_hashes(words.hash, n)
    first = words.first
    for t in range(len(first) - 1):
        a, b = first[t], first[t + 1]
        if b - a >= n:
            found = np.sort(grams[a : b - n + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        else:
            yield gram_hashes(words.hash[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)



# Every ASCII byte that is no letter or digit, or no letter, as a blank.
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


def plain_word_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Like ``word_chunks``, with all letters lower-cased and ASCII punctuation taken as white space."""
    for at, to, data, offsets in chunks(pc.utf8_lower(column), most):
        yield at, to, split_words(_PLAIN[data], offsets)


def letters_only(data: np.ndarray) -> np.ndarray:
    """Bytes with everything in ASCII but letters as blanks."""
    return _LETTERS[data]
