"""Token counts by greedy longest match, without building tokens.

The vocabulary is a trie. Where no longer token fits, a failure link tells
which trie node the unread rest of the match leads to, and a stored count how
many tokens were completed on the way. Each byte of a word is then read once,
however the word splits, and only numbers are added up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.batches import mapped
from finmart.llm.words import word_chunks

ROOT = 0
NOWHERE = -1


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The tokens of a byte-level vocabulary (a ``tokenizers`` file) as bytes, special tokens left out.

    Such files write each byte as one character: printable Latin-1 bytes as
    themselves, the others in order from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    content = json.loads(tokenizer_json)
    special = {t["content"] for t in content.get("added_tokens", [])}
    return [bytes(byte[c] for c in token) for token in content["model"]["vocab"] if token not in special]


@dataclass
class Automaton:
    """``step[node << 8 | byte]`` is a node's child; ``link`` and ``popped`` its failure link and the tokens completed on taking it."""

    step: dict[int, int]
    link: list[int]
    popped: list[int]


def build_automaton(tokens: list[bytes]) -> Automaton:
    step: dict[int, int] = {}
    depth_order: list[tuple[int, int, int]] = []  # parent, byte, node
    whole = {ROOT: False}
    for token in sorted(tokens, key=lambda t: (len(t), t)):
        node = ROOT
        for byte in token:
            child = step.get(node << 8 | byte)
            if child is None:
                child = step[node << 8 | byte] = len(whole)
                whole[child] = False
                depth_order.append((node, byte, child))
            node = child
        whole[node] = node != ROOT
    link, popped = [NOWHERE] * len(whole), [0] * len(whole)
    waiting = [[] for _ in whole]
    for parent, byte, node in depth_order:
        waiting[parent].append((byte, node))
    level = [ROOT]
    while level:
        below = []
        for parent in level:
            for byte, node in waiting[parent]:
                below.append(node)
                if whole[node]:
                    link[node], popped[node] = ROOT, 1
                    continue
                at, count = link[parent], popped[parent]
                while at != NOWHERE and (at << 8 | byte) not in step:
                    at, count = link[at], count + popped[at]
                if at != NOWHERE:
                    link[node], popped[node] = step[at << 8 | byte], count
        level = below
    return Automaton(step, link, popped)


def count_tokens(automaton: Automaton, word: bytes) -> int:
    """Tokens of a word under greedy longest match; 1 for a word that the vocabulary can't spell."""
    step, link, popped = automaton.step, automaton.link, automaton.popped
    node = count = 0
    for byte in word:
        while (child := step.get(node << 8 | byte)) is None:
            count += popped[node]
            node = link[node]
            if node == NOWHERE:
                return 1
        node = child
    while node != ROOT:
        count += popped[node]
        node = link[node]
        if node == NOWHERE:
            return 1
    return count


def token_counts(documents: DataFrame, tokens: list[bytes], before_word: bytes = b" ") -> DataFrame:
    """Words and tokens of every whole text of ``documents`` (doc_id, text): doc_id, n_words, n_tokens.

    Words are split at white space and spelled with ``before_word`` in front, as
    byte-level vocabularies write them. Null, empty and blank texts have 0 of
    both. Repeated rows are all counted; other columns are ignored.
    """
    built = build_automaton(tokens)
    model = documents.sparkSession.sparkContext.broadcast((built.step, built.link, built.popped))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(*model.value)
        known, length = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            n_words, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, _, words in word_chunks(batch["text"], fold_case=False):
                distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
                new = ~np.isin(distinct, known, assume_unique=True)
                if new.any():
                    fresh = [count_tokens(automaton, before_word + words.word(i)) for i in first[new]]
                    known, length = np.concatenate([known, distinct[new]]), np.concatenate([length, fresh])
                    order = np.argsort(known)
                    known, length = known[order], length[order]
                each = length[np.searchsorted(known, distinct)][inverse] if len(distinct) else np.zeros(0, np.int64)
                n_words.append(np.diff(words.first))
                n_tokens.append(np.diff(np.concatenate([[0], np.cumsum(each)])[words.first]))
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in (n_words, n_tokens)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_words", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.transform(mapped, count, "doc_id long, n_words long, n_tokens long")
