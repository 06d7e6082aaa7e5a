"""A training corpus from raw documents: language, near duplicates, benchmark copies, mixture, token ids.

Each stage takes (spark, docs, sf_dir) and returns what is left of ``docs``, with
the columns of documents; the last returns where each document's ids lie. Ids to
drop are written before the join, so Spark knows their size and sends them to
every task only when they are few. A document is known by its id and text together,
so missing and repeated ids don't mix documents up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import language_id
from finmart.llm.decontamination import contaminated
from finmart.llm.jaccard_join import near_duplicates
from finmart.llm.queries import written_digests
from finmart.llm.source_mixing import repeat_documents
from finmart.llm.stored import stored
from finmart.sources.tables import read_table


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of id and text in place of the id; only exact repeats share one."""
    return docs.withColumn("doc_id", _key())


def _rows(docs: DataFrame) -> DataFrame:
    """(row, key): whole rows beside their keys, so that no column of ``docs`` can clash with one of a stage."""
    return docs.select(F.struct("*").alias("row"), _key().alias("key"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    dropped = stored(keys.select(F.col("doc_id").alias("key")).distinct(), "dropped")
    return _rows(docs).join(dropped, "key", "left_anti").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language that the labelled ones teach."""
    return _without(docs, language_id.identify(_keyed(docs), language_id.fit(docs)).where("NOT accepted"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id, one without an id only if none has one; of exact repeats, keep one row."""
    ids = docs.select(_key().alias("key"), F.col("doc_id").alias("id")).groupBy("key").agg(F.first("id").alias("id"), F.count("*").alias("n"))
    ids = stored(ids, "ids")
    groups = stored(near_duplicates(_keyed(docs)).select("doc_id", "component_id").distinct().join(ids.withColumnRenamed("key", "doc_id"), "doc_id"), "groups")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).getField("doc_id").alias("kept"))
    left = _rows(_without(docs, groups.join(kept, "component_id").where("doc_id <> kept")))
    repeated = stored(ids.where("n > 1").select("key"), "repeated")
    once = left.join(repeated, "key", "left_anti")
    return once.unionByName(left.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return _without(docs, contaminated(_keyed(docs), read_table(spark, sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources as their weight asks; every document stays at least once."""
    return repeat_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids and return each document's place, length and checksum."""
    return written_digests(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark copies", without_benchmark),
    ("mixture", mixed),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written and read back for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
