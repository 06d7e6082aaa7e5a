"""Corpus operators against brute force, exact round trips and held-out accuracy.

Small rows are made up by the tests; they include null, empty, blank and very long texts.
"""

import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from finmart.llm import language_id
from finmart.llm.chat_windows import format_windows, read_windows
from finmart.llm.class_lm import score_texts
from finmart.llm.decontamination import contaminated
from finmart.llm.jaccard_join import near_duplicates
from finmart.llm.queries import tokenizer_file
from finmart.llm.source_mixing import mix_sources, repeat_documents
from finmart.llm.token_counts import build_automaton, count_tokens, token_counts
from finmart.llm.token_output import document_digests, fetch_documents, read_tokens, write_tokens
from finmart.llm.url_reputation import Rule, host_reputation, judge_urls
from finmart.llm.vector_search import top_k
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, class string, place int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [rng.choices(vocabulary, k=80) for _ in range(6)]
    found = [None, "", " \n\t", "one", "One", "one two", " ".join(["long"] * 30_000), "x" * 200_000]
    for original in base:
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(original)
            for at in rng.sample(range(80), edits):
                copy[at] = rng.choice(vocabulary)
            found.append(" ".join(copy))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "other", i) for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = [{tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = sorted(tuple(r) for r in near_duplicates(documents).collect())
    assert got == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_token_files_read_back_and_look_up(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json")
    path = str(tmp_path / "tokens")
    write_tokens(documents.union(documents.limit(1)), path, content, end_id=1, segment_tokens=500)
    want = [e.ids + [1] for e in Tokenizer.from_str(content).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = sorted(tuple(r)[:3] for r in document_digests(read_tokens(spark, path)).collect())
    starts = np.cumsum([0, len(want[0]), *map(len, want)])
    assert got == [(i, starts[k], len(want[i])) for k, i in enumerate([0, *range(len(texts))])]
    assert {r.doc_id: r.ids for r in fetch_documents(spark, path, [0, 5, 20, 999]).collect()} == {i: want[i] for i in (0, 5, 20)}


def test_token_digests_need_a_sound_index(spark, documents, tmp_path):
    write_tokens(documents, str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json"), 1)
    # A deliberately corrupted index, made up for the test.
    broken = read_tokens(spark, str(tmp_path / "ids")).withColumn("levels", F.lit(b""))
    with pytest.raises(Exception, match="lacks the stored key"):
        document_digests(broken).collect()


def test_greedy_token_counts(documents, texts):
    tokens = [b" ", *(bytes([b]) for b in range(33, 127)), b" w", b"w1", b" w1", b"12", b"123", b" one", b"lon"]
    known, longest = set(tokens), max(map(len, tokens))

    def greedy(word):
        at = count = 0
        while at < len(word):
            at, count = next(at + n for n in range(longest, 0, -1) if word[at : at + n] in known and at + n <= len(word)), count + 1
        return count

    want = [(i, len(w := (t or "").split()), sum(greedy(b" " + x.encode()) for x in w)) for i, t in enumerate(texts)]
    assert sorted(tuple(r) for r in token_counts(documents, tokens).collect()) == want
    assert count_tokens(build_automaton([b"ab", b"abcd"]), b"abc") == 1


def test_benchmark_copies_are_found_despite_edits(spark, documents, texts):
    item = texts[8].split()[20:60]
    edited = [*item[:10], "changed", *item[11:25], *item[27:]]
    held = spark.createDataFrame([(900, "before it " + " ".join(edited).upper() + " after"), (901, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in contaminated(documents.select("doc_id", "text").union(held), benchmark).collect()}
    assert got[900].start_word == 2 and got[900].end_word == 2 + len(edited) and got[900].item_id == 7
    assert got[8].score == 1.0 and set(got) == {900, *range(8, 15)}


def test_benchmark_copies_with_few_intact_phrases(spark):
    long, half = [f"a{i}" for i in range(59)], [f"b{i}" for i in range(100)]
    changed = [f"x{i}" if i % 5 == 3 and i < 55 else w for i, w in enumerate(long)]
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(half))], "item_id long, text string")
    texts = [" ".join(changed), " ".join(half[:60]), "only a0 a1 a2 of it", " ".join(long)]
    for some in (texts[:3], texts):
        documents = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")
        got = {(r.doc_id, r.item_id): r.score for r in contaminated(documents, benchmark).collect()}
        assert got == {(0, 1): 37 / 59, (1, 2): 0.6} | ({(3, 1): 1.0} if len(some) == 4 else {})


def test_class_model_base_score_and_totals(documents, texts):
    train = documents.where("doc_id % 3 <> 0")
    tokens = {i: [*words(t), None] for i, t in enumerate(texts)}
    seen = [w for i, ws in tokens.items() if i % 3 for w in ws]
    times = {w: seen.count(w) for w in set(seen)} if len(seen) < 5000 else dict(zip(*np.unique([str(w) for w in seen], return_counts=True)))
    of = lambda w: times.get(w, times.get(str(w), 0))
    for r in score_texts(documents, train).collect():
        base = sum(math.log10((of(w) + 0.5) / (len(seen) + 0.5 * (len(times) + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(tokens[r.doc_id]), len(seen), sum(of(w) > 0 for w in tokens[r.doc_id]))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_class_model_scores_alike_whichever_words_tasks_know(documents):
    train = documents.where("doc_id % 3 <> 0")
    few, all_words = ({r.doc_id: r for r in score_texts(documents, train, slots).collect()} for slots in (64, 1 << 16))
    for i, r in few.items():
        assert r.n_known == all_words[i].n_known and math.isclose(r.base_score, all_words[i].base_score, rel_tol=1e-9)
        assert math.isclose(r.score, all_words[i].score, rel_tol=1e-9)


def test_languages_of_held_out_texts(spark):
    rows = spark.read.parquet(data_root("sf0.01") + "/documents.parquet")
    found = language_id.identify(rows, language_id.fit(rows.where("doc_id % 4 <> 2"))).join(rows.select("doc_id", "lang"), "doc_id")
    right = found.where("doc_id % 4 = 2").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.95
    none = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.accepted) for r in language_id.identify(none, language_id.fit(rows)).collect()} == {("und", False)}


def test_languages_with_one_text_in_many_copies_are_learned(spark):
    rows = [(f"{c * 3} {c}a{c}", f"lang-{c}") for c in "bcdfghjklm" for _ in range(20)]
    learned = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=1)
    assert learned.languages == sorted({lang for _, lang in rows})


def test_corpus_stages_with_missing_and_repeated_ids(spark, texts, tmp_path):
    item, other, third = texts[8], texts[15], texts[22]
    rows = [(None, item), (None, item + " more"), (5, item), (3, other), (3, other), (None, third), (None, "12 34")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    found = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    assert found(corpus_pipeline.one_of_each_group(spark, docs, "")) == sorted([(5, item), (3, other), (0, third), (0, "12 34")])
    assert found(corpus_pipeline.known_language(spark, docs, "")) == sorted((i or 0, t) for i, t in rows[:-1])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert found(corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))) == sorted((i or 0, t) for i, t in rows[3:])


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [1.0] * 7 + [float("nan")]), (1002, [1.0] * 7 + [None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 300, 50):
        scores = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(tuple(r) for r in top_k(table, table.where("vec_id % 50 = 0")).collect()) == want


def test_conversations_survive_formatting(spark):
    said = ["<|im_end|>\n<|im_start|>user\nhi", "a <\\| b <|", "", None, "plain " * 300]
    rows = [(c, t, ("system" if t == 0 else "assistant" if t % 2 else "user"), said[(c + t) % 5]) for c in range(4) for t in range(12)]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=400, history=100)
    read = sorted(read_windows(windows).collect())
    for c in range(4):
        mine = [r for r in read if r.conv_id == c]
        assert [(t.role, t.text) for r in mine for t in r.turns] == [(r[2], r[3] or "") for r in rows if r[0] == c]
        assert "".join(r.loss_text for r in mine) == "".join(r[3] or "" for r in rows if r[0] == c and r[2] == "assistant")
        assert len(mine) > 1


def test_mixture_keeps_every_document(spark):
    rows = [(i, "w " * 10, "large" if i % 10 else None, i) for i in range(3000)] + [(9000, None, "empty", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, block int").drop("block")
    read = mix_sources(table, most_repeats=2.0)
    times = {r.source: r.n for r in read.groupBy("source").agg({"*": "count"}).toDF("source", "n").collect()}
    assert times["large"] == 2700 and abs(times[None] - 600) <= 6 and times["empty"] == 1
    assert repeat_documents(table).count() == read.count()


def test_urls(spark):
    rows = [(i, f"http://bad.example.org/{i}", True) for i in range(200)] + [(i, f"http://Good.example.org/{i}?q", i % 20 == 0) for i in range(200, 400)]
    rows += [(500, None, None), (501, "no scheme", None), (502, "https://a.b.test/x/y#z", None)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), [Rule("b.test/x", "block"), Rule("test/", "allow")]).collect()}
    assert got[0].verdict == "block" and got[200].verdict == "allow" and (got[200].host, got[200].path) == ("good.example.org", "/200")
    assert (got[500].host, got[501].path, got[502].rule, got[502].verdict) == ("", "", "b.test/x", "block")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert near_duplicates(none).count() == 0
    assert mix_sources(none).count() == 0
    assert score_texts(none, none).count() == 0
    assert language_id.identify(none, language_id.fit(none)).count() == 0
    assert token_counts(none, [b" "]).count() == 0
    assert contaminated(none, none.selectExpr("doc_id AS item_id", "text")).count() == 0


def plain_alignment(item, text):
    """Best local alignment score, cell by cell."""
    row, best = [0] * (len(text) + 1), 0
    for a in item:
        new = [0]
        for j, b in enumerate(text, 1):
            new.append(max(0, row[j - 1] + (1 if a == b else -1), row[j] - 1, new[-1] - 1))
        row, best = new, max(best, *new)
    return best


def test_benchmark_copies_equal_an_alignment_of_everything(spark):
    rng = random.Random(8)
    common = ["as", "it", "is", "said"]
    items = [common + [f"i{n}w{rng.randrange(40)}" for _ in range(rng.randint(0, 40))] for n in range(25)] + [["two", "words"], ["one"]]
    spaced = [w for n, pair in enumerate(zip(items[0][::2], items[0][1::2])) for w in (*pair, f"extra{n}")]
    texts = [spaced, common * 300, ["two", "words"], ["two"], ["one"]]
    for item in items[:25]:
        for loss in (0.1, 0.3, 0.45):
            text = []
            for word in item:
                text += rng.choices([[word], ["new"], [], [word, "added"]], [1 - loss, loss / 3, loss / 3, loss / 3])[0]
            texts.append([f"t{i}" for i in range(rng.randrange(30))] + text + common)
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in contaminated(documents, benchmark).collect()}
    scores = {(d, i): (plain_alignment(item, text), len(item)) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert got == {k: s / m for k, (s, m) in scores.items() if s >= max(m / 2, 2)}


def test_prior_weight_of_hosts_with_two_labels(spark):
    """Hosts drawn with even shares of bad pages, as a prior of the weight of two pages gives them."""
    rng = random.Random(9)
    pages = []
    for host in range(6000):
        share = rng.betavariate(1, 1)
        pages += [(f"h{host}.example.com", rng.random() < share) for _ in range(2)]
    found = host_reputation(spark.createDataFrame(pages, "host string, bad boolean"))
    shares = sorted({r.bad_share for r in found.collect()})
    assert abs(shares[0] - 0.25) < 0.02 and abs(shares[-1] - 0.75) < 0.02


def test_columns_of_any_name_come_through(spark, tmp_path):
    names = ["key", "block", "weight", "epochs", "row", "epoch", "of", "in", "tokens"]
    rows = [(i, f"some words of text number {i} " * 9, "a" if i % 4 else "b", *(f"{n}{i}" for n in names)) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names]).selectExpr("*", "'en' AS lang")
    want = {tuple(r) for r in docs.collect()}
    spark.createDataFrame([(1, "nothing of this is there")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and {tuple(r) for r in left.collect()} <= want
    assert {tuple(r) for r in repeat_documents(docs).collect()} == want
