"""Near-duplicate documents by an exact similarity join on word n-grams.

Two texts are linked when the Jaccard similarity of their sets of 5-word
shingles is at least 0.8. The join is exact and never compares all pairs:

1. Texts with equal sets form a class; only classes are compared.
2. Each class orders its shingles rare first. Two sets that are similar
   enough must share a shingle in their first few (the prefix), so only
   prefixes are shuffled. Frequencies come from a table of fixed size that
   counts every shingle of the corpus by hash: a rough order costs time, never
   results, as long as all tasks use the same one.
3. Classes that share a prefix shingle are first compared with one of them
   only, the one with the fewest rarer shingles (usually the text that the
   others were copied from). Classes linked with the same one need no further
   comparison, which keeps a group of thousands of near copies linear.
4. The remaining pairs pass length, positional and suffix filters, and each
   is verified once on the whole texts.
5. Links are closed to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.batches import mapped
from finmart.llm.components import connected_components
from finmart.llm.count_tables import summed_table
from finmart.llm.stored import stored
from finmart.llm.words import mix, shingle_sets, word_chunks

# Frequency table: 2^22 counters, sent to every task as 16 MB.
COUNTERS = 1 << 22
# Parts of the hash range whose sizes bound how far two sets differ.
_PARTS = 64


def _class_of(found: np.ndarray) -> int:
    """A key for the whole set: equal sets get the same key."""
    total = np.add.reduce(mix(found + np.uint64(77))) if len(found) else np.uint64(0)
    return int(mix(np.array([total ^ np.uint64(len(found))], np.uint64)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the size and key of its shingle set and the set's spread over the hash range."""
    for batch in batches:
        sizes, keys, spread = [], [], []
        for _, _, words in word_chunks(batch["text"]):
            for found in shingle_sets(words):
                sizes.append(len(found))
                keys.append(_class_of(found))
                parts = np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=_PARTS)
                spread.append(np.minimum(parts, 65535).astype("<u2").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(spread, pa.binary())],
            names=["doc_id", "n_shingles", "class", "spread"],
        )


def _count_shingles(batch: pa.RecordBatch, table: np.ndarray) -> None:
    for _, _, words in word_chunks(batch["text"]):
        found = [s for s in shingle_sets(words) if len(s)]
        if found:
            slots = (np.concatenate(found) & np.uint64(COUNTERS - 1)).astype(np.int64)
            np.add.at(table, slots, np.uint32(1))


def _prefixes(frequencies):
    """Prefix entries of each class, its shingles ordered rare first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequencies.value
        seen: set[int] = set()
        for batch in batches:
            for _, _, words in word_chunks(batch["text"]):
                grams, keys, sizes, places = [], [], [], []
                for found in shingle_sets(words):
                    n = len(found)
                    if not n or (key := _class_of(found)) in seen:
                        continue
                    if len(seen) < 200_000:  # saves shuffling repeats; they change nothing
                        seen.add(key)
                    length = n - (4 * n + 4) // 5 + 1
                    often = table[(found & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.int64)
                    if length < n:
                        cut = np.partition(often, length - 1)[length - 1]
                        near = np.flatnonzero(often <= cut)
                        found, often = found[near], often[near]
                    order = np.lexsort((found, often))[:length]
                    grams.append(found[order])
                    keys.append(key)
                    sizes.append(n)
                    places.append(length)
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate(grams).view(np.int64)),
                            pa.array(np.repeat(np.array(keys, np.int64), places)),
                            pa.array(np.repeat(np.array(sizes, np.int32), places)),
                            pa.array(np.concatenate([np.arange(p, dtype=np.int32) for p in places])),
                        ],
                        names=["gram", "class", "size", "place"],
                    )

    return run


def _with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of entries sorted by gram and place: those of grams that several classes share, each with the gram's first entry.

    Rows of one gram may span batches; only the gram's first entry is kept in
    memory.
    """
    names = ["gram", "class", "size", "place"]
    first: tuple | None = None  # of the gram that the last batch ended with
    sent = False
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch[n].to_numpy() for n in names]
        if first is not None:
            cols = [np.concatenate([[f], c]).astype(c.dtype) for f, c in zip(first, cols)]
        gram, key, size, place = cols
        starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        lengths = np.diff(np.append(starts, len(gram)))
        head = np.repeat(starts, lengths)
        other = key != key[head]
        rows = np.flatnonzero(other)
        leaders = starts[np.add.reduceat(other.astype(np.int64), starts) > 0]
        if sent:
            leaders = leaders[leaders != 0]
        last = starts[-1]
        same = last == 0 and first is not None
        sent = (sent and same) or bool(other[last:].any())
        first = tuple(c[last] for c in cols)
        keep = np.concatenate([leaders, rows])
        if len(keep):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[keep]) for c in cols] + [pa.array(c[head[keep]]) for c in (key, size, place)],
                names=[*names, "first_class", "first_size", "first_place"],
            )


def _spread_allows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix filter: drop pairs whose sets differ too much in size in too many parts of the hash range."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, _PARTS).astype(np.int64) for c in ("a_spread", "b_spread"))
        total = batch["a_size"].to_numpy().astype(np.int64) + batch["b_size"].to_numpy()
        keep = np.abs(a - b).sum(axis=1) <= total - 2 * ((4 * total + 8) // 9)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole texts reach the similarity."""
    for batch in batches:
        keep = []
        for x, y in zip(_sets(batch["a_text"]), _sets(batch["b_text"])):
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= 80 * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, words in word_chunks(column):
        yield from shingle_sets(words)


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Of candidate pairs of classes (a, b), those that are similar, as pairs of their documents (a, b)."""
    of = lambda side: classes.selectExpr(f"class AS {side}_class", f"doc_id AS {side}", f"n_shingles AS {side}_size", f"spread AS {side}_spread")
    pairs = pairs.selectExpr("a AS a_class", "b AS b_class").join(of("a"), "a_class").join(of("b"), "b_class")
    pairs = pairs.select("a", "b", "a_size", "b_size", "a_spread", "b_spread").transform(mapped, _spread_allows, "a long, b long")
    text_of = lambda side: texts.selectExpr(f"doc_id AS {side}", f"text AS {side}_text")
    return pairs.join(text_of("a"), "a").join(text_of("b"), "b").select("a", "b", "a_text", "b_text").transform(mapped, _similar, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents.

    ``documents`` has doc_id and text; other columns are ignored. Returns per
    document: doc_id, n_shingles (size of its set of 5-word shingles; a
    shorter text is one shingle) and component_id (the smallest doc_id
    reachable over links, its own included). A null, empty or blank text has
    no shingles and is linked with nothing. Repeated rows give repeated rows;
    an empty table gives an empty result.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(documents.transform(mapped, _describe, "doc_id long, n_shingles long, class long, spread binary"), "shingle-sets")
    filled = described.where("n_shingles > 0")
    classes = stored(filled.groupBy("class").agg(*(F.min(c).alias(c) for c in ("doc_id", "n_shingles", "spread"))), "classes")

    frequencies = spark.sparkContext.broadcast(np.minimum(summed_table(documents.select("text"), _count_shingles, COUNTERS), 2**32 - 1).astype(np.uint32))
    entries = documents.select("text").transform(mapped, _prefixes(frequencies), "gram long, class long, size int, place int")
    shared = stored(
        entries.repartition("gram")
        .sortWithinPartitions("gram", "place", "class")
        .transform(mapped, _with_first, "gram long, class long, size int, place int, first_class long, first_size int, first_place int"),
        "shared-shingles",
    )
    involved = classes.join(shared.select("class").distinct(), "class", "left_semi")
    texts = stored(documents.join(involved.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared-texts")

    # Everything against the first class of its shared shingles.
    stars = shared.where(
        "class <> first_class AND 5 * least(size, first_size) >= 4 * greatest(size, first_size)"
        " AND least(place, first_place) + least(size - place, first_size - first_place) >= ceil(4 * (size + first_size) / 9)"
    )
    stars = stars.selectExpr("least(class, first_class) AS a", "greatest(class, first_class) AS b").distinct()
    links = stored(_verified(stars, classes, texts), "links")

    # Classes linked with the same one carry its name; only others are compared further.
    hubs = links.groupBy("b").count().union(links.groupBy("a").count()).groupBy("b").agg(F.sum("count").alias("degree"))
    ends = links.union(links.selectExpr("b", "a")).join(hubs.selectExpr("b", "struct(degree, b) AS hub"), "b")
    near = ends.groupBy("a").agg(F.max("hub").alias("hub")).join(hubs.selectExpr("b AS a", "struct(degree, b) AS own"), "a")
    near = near.selectExpr("a AS doc_id", "greatest(hub, own).b AS star")
    named = classes.join(near, "doc_id").select("class", "star")
    rest = shared.select("gram", "class", "size", "place").distinct().join(named, "class", "left")
    rest = rest.withColumn("star", F.coalesce("star", "class"))
    several = rest.groupBy("gram").agg(F.min("star").alias("low"), F.max("star").alias("high")).where("low <> high").select("gram")
    # Only these shingles can be common to such a pair, so of a set's places before a shingle only theirs count.
    in_order = Window.partitionBy("class").orderBy("place")
    rest = stored(rest.join(several, "gram", "left_semi").withColumn("before", F.row_number().over(in_order) - 1), "open-shingles")
    of = lambda side: [f"{c} AS {side}_{c}" for c in ("size", "place", "before", "star")]
    a = rest.where("place <= size - ceil(8 * size / 9)").selectExpr("gram", "class AS a", *of("a"))
    b = rest.selectExpr("gram", "class AS b", *of("b"))
    pairs = a.join(b, "gram").where(
        "a_star <> b_star AND (a_size < b_size OR a_size = b_size AND a < b) AND 5 * a_size >= 4 * b_size"
        " AND least(a_before, b_before) + least(a_size - a_place, b_size - b_place) >= ceil(4 * (a_size + b_size) / 9)"
    )
    more = _verified(pairs.select("a", "b").distinct(), classes, texts)
    groups = connected_components(links.union(more))

    labelled = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.select("class", F.coalesce("component", "doc_id").alias("component_id"))
    return described.join(labelled, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
