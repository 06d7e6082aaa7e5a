"""Scoring texts with a class-based bigram model (Brown clustering).

Every word of the training corpus has a class; a word's probability is that of
its class after the class of the word before, times the word's share of its
class. The exchange algorithm starts with the most frequent words, then sweeps
over the whole vocabulary move each word to the class that makes the text
likeliest. The most frequent word of each of a fixed number of hash slots (the
head) is known to every task; the classes and counts of all others (the tail) are
a stored table that is joined in. Which words are in the head changes the speed, not the scores.
Probabilities add up to 1 over all words seen and one unseen word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.batches import mapped
from finmart.llm.count_tables import summed_table
from finmart.llm.stored import stored
from finmart.llm.words import Words, word_chunks

SLOTS = 1 << 19
CLUSTERED = 1024  # words that the exchange algorithm moves one by one before the sweeps over all words
CLASSES = 16
NO_CLASS = CLASSES  # of words not placed yet, and of unseen words
SWEEPS = 2
CLASS_WEIGHT = 0.95  # the rest goes to the words' plain frequencies
END = np.uint64(1)  # stands for the end of a text, as a word
_CONTEXTS = 2 * CLASSES  # classes before a word, then classes after it


def _with_ends(words: Words) -> np.ndarray:
    return np.insert(words.hash, words.first[1:], END)


def _slots(head: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The slot of each token, -1 outside the head."""
    slot = (tokens & np.uint64(len(head) - 1)).astype(np.int64)
    return np.where(head[slot] == tokens, slot, -1)


def _pairs(head: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word before, its slot, word, its slot) for every token; each run of texts follows the end of another text."""
    tokens = _with_ends(words)
    slot = _slots(head, tokens)
    return _before(tokens, END), _before(slot, _slots(head, np.array([END]))[0]), tokens, slot


def _before(values: np.ndarray, first: int) -> np.ndarray:
    return np.concatenate([np.array([first], values.dtype), values[:-1]])


def count_words(training: DataFrame) -> DataFrame:
    """(word, times) for every distinct word hash of the texts, their ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, inverse = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
            return words, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)

        for batch in batches:
            for _, _, words in word_chunks(batch["text"]):
                parts.append(np.unique(_with_ends(words), return_counts=True))
            if len(parts) > 32:
                parts = [merged()]
        if parts:
            words, times = merged()
            for a in range(0, len(words), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(words[a : a + (1 << 16)].view(np.int64)), pa.array(times[a : a + (1 << 16)])], names=["word", "times"])

    return training.select("text").transform(mapped, count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """A class for each word, from the counts of word pairs: every word in turn moves to the class that makes the text likeliest."""
    n = len(pairs)
    of = np.arange(n) % classes
    member = np.eye(classes)[of]
    together = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            own = of[w]
            self_pairs = pairs[w, w]
            after = np.bincount(of, pairs[w], classes)
            before = np.bincount(of, pairs[:, w], classes)
            after[own] -= self_pairs
            before[own] -= self_pairs
            together[own] -= after
            together[:, own] -= before
            together[own, own] -= self_pairs
            rows, columns = together.sum(axis=1), together.sum(axis=0)
            change = (_gain(together + after) - _gain(together)).sum(axis=1) + (_gain(together.T + before) - _gain(together.T)).sum(axis=1)
            same = np.diag(together)
            change += _gain(same + after + before + self_pairs) + _gain(same) - _gain(same + after) - _gain(same + before)
            change -= _gain(rows + after.sum() + self_pairs) - _gain(rows) + _gain(columns + before.sum() + self_pairs) - _gain(columns)
            best = int(change.argmax()) if change.max() > change[own] + 1e-6 else own
            together[best] += after
            together[:, best] += before
            together[best, best] += self_pairs
            of[w] = best
            moved += best != own
        if not moved:
            break
    return of


def _first_classes(training: DataFrame, vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, sorted, and their classes by exchange."""
    rows = vocabulary.orderBy(F.desc("times"), "word").limit(CLUSTERED).select("word").collect()
    top = np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))
    known = training.sparkSession.sparkContext.broadcast(top)

    def word_pairs(batch: pa.RecordBatch, table: np.ndarray) -> None:
        top = known.value
        for _, _, words in word_chunks(batch["text"]):
            tokens = _with_ends(words)
            at = np.minimum(np.searchsorted(top, tokens), len(top) - 1)
            word = np.where(top[at] == tokens, at, CLUSTERED)
            last = _before(word, CLUSTERED)
            both = (word < CLUSTERED) & (last < CLUSTERED)
            np.add.at(table, last[both] * CLUSTERED + word[both], np.uint32(1))

    pairs = summed_table(training.select("text"), word_pairs, CLUSTERED * CLUSTERED).reshape(CLUSTERED, CLUSTERED)
    return top, exchange_classes(pairs[: len(top), : len(top)].astype(float))


def _tail_pairs(training: DataFrame, head: np.ndarray) -> DataFrame:
    """A row for each tail word beside another word: (tail, side, slot, other).

    side is 0 when the other word comes before and 1 when it comes after; it is
    given by its slot or, when it is a tail word too, by ``other``.
    """
    known = training.sparkSession.sparkContext.broadcast(head)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in word_chunks(batch["text"]):
                last, last_slot, word, slot = _pairs(known.value, words)
                for side, tail, tail_slot, other, other_slot in ((0, word, slot, last, last_slot), (1, last, last_slot, word, slot)):
                    at = np.flatnonzero(tail_slot < 0)
                    columns = [
                        pa.array(tail[at].view(np.int64)),
                        pa.array(np.full(len(at), side, np.int32)),
                        pa.array(other_slot[at].astype(np.int32)),
                        pa.array(other[at].view(np.int64), mask=other_slot[at] >= 0),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["tail", "side", "slot", "other"])

    return stored(training.select("text").transform(mapped, pairs, "tail long, side int, slot int, other long"), "tail-pairs")


def _head_contexts(training: DataFrame, pairs: DataFrame, head: np.ndarray, classes: np.ndarray, tail: DataFrame) -> np.ndarray:
    """How often each class stands before and after each head word."""
    known = training.sparkSession.sparkContext.broadcast((head, classes))
    size = len(head) * _CONTEXTS

    def in_texts(batch: pa.RecordBatch, table: np.ndarray) -> None:
        head, classes = known.value
        for _, _, words in word_chunks(batch["text"]):
            _, last, _, word = _pairs(head, words)
            both = (last >= 0) & (word >= 0)
            last, word = last[both], word[both]
            before, after = classes[last], classes[word]
            np.add.at(table, (word * _CONTEXTS + before)[before < NO_CLASS], np.uint32(1))
            np.add.at(table, (last * _CONTEXTS + CLASSES + after)[after < NO_CLASS], np.uint32(1))

    def beside_tail(batch: pa.RecordBatch, table: np.ndarray) -> None:
        np.add.at(table, batch["at"].to_numpy(), np.uint32(1))

    placed = tail.where(F.col("class") < NO_CLASS).select(F.col("word").alias("tail"), "class")
    at = F.col("slot").cast("long") * _CONTEXTS + (1 - F.col("side")) * CLASSES + F.col("class")
    beside = pairs.where("slot >= 0").select("tail", "side", "slot").join(placed, "tail").select(at.alias("at"))
    table = summed_table(training.select("text"), in_texts, size)
    return summed_table(beside, beside_tail, size, table).reshape(len(head), _CONTEXTS)


def _tail_contexts(pairs: DataFrame, classes: np.ndarray, tail: DataFrame) -> DataFrame:
    """``tail`` with how often each class stands before and after each word, as n0, n1, ..."""
    known = pairs.sparkSession.sparkContext.broadcast(classes)

    def of_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = known.value[batch["slot"].to_numpy()]
            code = np.where(found < NO_CLASS, batch["side"].to_numpy() * CLASSES + found, -1)
            yield pa.RecordBatch.from_arrays([batch["tail"], pa.array(code.astype(np.int32))], names=["tail", "code"])

    by_slot = pairs.where("slot >= 0").select("tail", "side", "slot").transform(mapped, of_slot, "tail long, code int")
    placed = tail.where(F.col("class") < NO_CLASS).select(F.col("word").alias("other"), "class")
    by_word = pairs.where("other IS NOT NULL").join(placed, "other").select("tail", (F.col("side") * CLASSES + F.col("class")).alias("code"))
    counts = [F.count_if(F.col("code") == i).alias(f"n{i}") for i in range(_CONTEXTS)]
    found = by_slot.union(by_word).withColumnRenamed("tail", "word").repartition("word").groupBy("word").agg(*counts)
    return stored(tail.join(found, "word", "left").na.fill(0), "tail-contexts")


def _moved(contexts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Tail words with the class that fits their contexts best."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch[f"n{i}"].to_numpy() for i in range(_CONTEXTS)], axis=1)
            best = (counts @ weights).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["times"], pa.array(best)], names=["word", "times", "class"])

    return stored(contexts.transform(mapped, choose, "word long, times long, class int"), "tail-classes")


def _outside(vocabulary: DataFrame, head: np.ndarray) -> DataFrame:
    known = vocabulary.sparkSession.sparkContext.broadcast(head)

    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_slots(known.value, batch["word"].to_numpy().view(np.uint64)) < 0))

    return vocabulary.select("word", "times").transform(mapped, outside, "word long, times long")


def _all_classes(training: DataFrame, vocabulary: DataFrame, head: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """(class of each slot's word, tail words with times and class, counts of class pairs)."""
    spark = training.sparkSession
    top, of_top = _first_classes(training, vocabulary)
    classes = np.full(len(head), NO_CLASS, np.int64)
    slot = _slots(head, top)
    classes[slot[slot >= 0]] = of_top[slot >= 0]
    known = spark.createDataFrame(list(zip(top.view(np.int64).tolist(), of_top.tolist())), "word long, class int")
    tail = _outside(vocabulary, head).join(F.broadcast(known), "word", "left")
    tail = stored(tail.select("word", "times", F.coalesce("class", F.lit(NO_CLASS)).alias("class")), "tail-classes")
    pairs = _tail_pairs(training, head)
    best = None
    for sweep in range(SWEEPS + 1):
        of_head = _head_contexts(training, pairs, head, classes, tail)
        of_tail = _tail_contexts(pairs, classes, tail)
        together = np.zeros((CLASSES, CLASSES))
        for c in range(CLASSES):
            together[:, c] = of_head[:, :CLASSES].sum(axis=0, where=(classes == c)[:, None])
        for c, *counts in of_tail.where(F.col("class") < NO_CLASS).groupBy("class").agg(*[F.sum(f"n{i}") for i in range(CLASSES)]).collect():
            together[:, c] += counts
        if sweep:
            likelihood = _gain(together).sum() - _gain(together.sum(axis=0)).sum() - _gain(together.sum(axis=1)).sum()
            if best and likelihood <= best[0]:
                break
            best = likelihood, classes, tail, together
        if sweep < SWEEPS:
            smooth = together + 0.5
            fit = np.log(smooth / smooth.sum(axis=1, keepdims=True) / (smooth.sum(axis=0) / smooth.sum()))
            weights = np.vstack([fit, fit.T])
            classes = np.concatenate([(part @ weights).argmax(axis=1) for part in np.array_split(of_head, 16)])
            classes[~there] = NO_CLASS
            tail = _moved(of_tail, weights)
        del of_head  # the next one is as large
    return best[1:]


def score_texts(documents: DataFrame, training: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text) with a model of the texts of ``training`` (text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under plain word
    frequencies, with half a count added to every word and one for unseen words),
    score (log10 probability under the class model) and perplexity. A null
    text is empty and has one token. Repeated rows are all scored. Without
    training texts, nothing is known and every token has probability 1.
    ``slots``, a power of two from 4, bounds the words that every task knows.
    """
    context = documents.sparkSession.sparkContext
    vocabulary = stored(count_words(training), "vocabulary")
    distinct, total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    slot = F.col("word").bitwiseAND(F.lit(slots - 1))
    chosen = vocabulary.groupBy(slot.alias("slot")).agg(F.max(F.struct("times", "word")).alias("w")).select("slot", "w.word", "w.times").toArrow()
    head, times = np.zeros(slots, np.uint64), np.zeros(slots, np.int64)
    at = chosen["slot"].to_numpy()
    head[at], times[at] = chosen["word"].to_numpy().view(np.uint64), chosen["times"].to_numpy()
    all_words = total + 0.5 * (distinct + 1)
    unseen = 0.5 / all_words
    if total:
        classes, tail, together = _all_classes(training, vocabulary, head, times > 0)
    else:
        classes, tail, together = np.full(slots, NO_CLASS), vocabulary.withColumn("class", F.lit(NO_CLASS)), np.zeros((CLASSES, CLASSES))
    size = np.bincount(classes, times, CLASSES + 1)[:CLASSES]
    for c, n in tail.groupBy("class").agg(F.sum("times")).collect():
        size[c] += n
    share = size / max(total, 1)
    # The last row is for what follows an unseen word. An unseen word itself has its plain probability.
    follow = np.vstack([(together + share) / (together.sum(axis=1, keepdims=True) + 1), share])
    factor = CLASS_WEIGHT * (1 - unseen) * follow / np.maximum(size, 1)
    model = context.broadcast((head, classes, times, factor))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, classes, times, factor = model.value
        for batch in batches:
            for row, to, words in word_chunks(batch["text"]):
                last, last_slot, word, slot = _pairs(head, words)
                there, last_there = slot >= 0, last_slot >= 0
                first = words.first + np.arange(len(words.first))
                text = np.repeat(np.arange(to - row), np.diff(first))
                total_of = lambda x, which: np.bincount(text[which], x[which], to - row)
                plain = (times[slot] + 0.5) / all_words
                both = there & last_there
                own = np.zeros(len(word))
                own[both] = np.log10(factor[classes[last_slot[both]], classes[slot[both]]] * times[slot[both]] + (1 - CLASS_WEIGHT) * plain[both])
                left = np.flatnonzero(~both)
                pairs = pa.StructArray.from_arrays(
                    [
                        pa.array(last[left].view(np.int64), mask=last_there[left]),
                        pa.array(np.where(last_there, classes[last_slot], NO_CLASS)[left].astype(np.int32)),
                        pa.array(word[left].view(np.int64), mask=there[left]),
                        pa.array(np.where(there, classes[slot], NO_CLASS)[left].astype(np.int32)),
                        pa.array(np.where(there, times[slot], 0)[left]),
                    ],
                    names=["last", "last_class", "word", "class", "times"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, to - row),
                        pa.array(np.diff(first)),
                        pa.array(total_of(there, there).astype(np.int64)),
                        pa.array(total_of(np.log10(plain), there)),
                        pa.array(total_of(own, both)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(left, first).astype(np.int32)), pairs),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "base", "own", "pairs"],
                )

    schema = "doc_id long, n_tokens long, n_known long, base double, own double, pairs array<struct<last:long,last_class:int,word:long,class:int,times:long>>"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").transform(mapped, score, schema)
    scored = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    pairs = scored.select("row", F.explode("pairs").alias("p")).select("row", "p.*")
    before = tail.select(F.col("word").alias("last"), F.col("class").alias("found"))
    looked_up = pairs.where("last IS NOT NULL").join(before, "last", "left").withColumn("last_class", F.coalesce("found", "last_class"))
    columns = ["row", "last_class", "word", "class", "times"]
    pairs = pairs.where("last IS NULL").select(columns).union(looked_up.select(columns))
    own = tail.select("word", F.col("class").alias("found"), F.col("times").alias("seen"))
    looked_up = pairs.where("word IS NOT NULL").join(own, "word", "left").withColumns({"class": F.coalesce("found", "class"), "times": F.coalesce("seen", "times")})
    pairs = pairs.where("word IS NULL").select(columns).union(looked_up.select(columns))
    plain = (F.col("times") + 0.5) / F.lit(float(all_words))
    by_class = F.get(F.array(*[F.lit(float(x)) for x in factor.ravel()]), F.col("last_class") * CLASSES + F.col("class"))
    chance = F.when(F.col("times") > 0, by_class * F.col("times") + (1 - CLASS_WEIGHT) * plain).otherwise(plain)
    others = pairs.groupBy("row").agg(
        F.sum(F.log10(chance)).alias("rest"),
        F.sum(F.when(F.col("word").isNotNull(), F.log10(plain))).alias("base_rest"),
        F.count_if(F.col("word").isNotNull() & (F.col("times") > 0)).alias("known"),
    )
    whole = F.col("own") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("pairs").join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_rest", F.lit(0.0))).alias("base_score"),
        whole.alias("score"),
        F.pow(F.lit(10.0), -whole / F.col("n_tokens")).alias("perplexity"),
    )
