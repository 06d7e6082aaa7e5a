"""The corpus jobs over stored tables: each takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import language_id
from finmart.llm.class_lm import score_texts
from finmart.llm.collocations import collocations
from finmart.llm.decontamination import contaminated
from finmart.llm.fingerprints import fingerprints
from finmart.llm.jaccard_join import near_duplicates
from finmart.llm.source_mixing import mix_sources
from finmart.llm.token_counts import byte_level_tokens, token_counts
from finmart.llm.token_output import document_digests, read_tokens, write_tokens
from finmart.llm.url_reputation import Rule, judge_urls
from finmart.llm.vector_search import top_k
from finmart.llm.whitening import whiten
from finmart.session import new_workspace
from finmart.sources.tables import read_table

END_ID = 1
URL_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """The content of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's url; a page's outcome is the label of the document whose number its path holds."""
    number = F.regexp_extract("url", r"/([0-9]+)(?=[^0-9]|$)", 1).try_cast("long")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", number.alias("doc_id"))
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max(F.expr("toxic = 1 OR quality = 0")).alias("bad"))
    return judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def benchmark_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold copies of benchmark items."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a class model of four fifths of them."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_texts(documents, documents.where(fold("doc_id", 5) != 1))
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def mixed_reading_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each document is read in a mixture that repeats small sources at most twice as often as the largest."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(documents, language_id.fit(documents.where(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def stored_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids and return where each lies and a checksum of its ids."""
    return written_digests(read_table(spark, sf_dir, "documents"))


def written_digests(documents: DataFrame) -> DataFrame:
    """Write token ids of ``documents`` to a new folder and describe them as read back."""
    path = new_workspace(documents.sparkSession, "tokens")
    write_tokens(documents, path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return document_digests(read_tokens(documents.sparkSession, path))


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts(read_table(spark, sf_dir, "documents"), byte_level_tokens(tokenizer_file("byte_bpe_50k.json")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the four strongest principal components, each with unit variance."""
    return whiten(read_table(spark, sf_dir, "embeddings"))


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(read_table(spark, sf_dir, "documents"))


def text_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A fingerprint of every document, compared with that of an edited copy and of the next document."""
    return fingerprints(read_table(spark, sf_dir, "documents"))
