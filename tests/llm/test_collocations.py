"""Collocations against a count of every phrase; texts are made up by the tests."""

import random
import re
from collections import Counter

from finmart.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, a string"


def brute_force(rows, least, most):
    counts, totals = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                found.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        kept = []
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if not any(100 * b >= 50 * a for b in longer):
                score, k = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = [*"abcdefghijkl", "Élan", "straße", "x" * 300, "\x0bv", "\x1f"]
    rows = [(None, "en"), ("", None), (" \t\n", "en"), ("a", None), ("a b " * 3000, "de")]
    for _ in range(400):
        words = rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=rng.randint(1, 30))
        rows.append(("".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "? "]) for w in words), rng.choice(["en", "en", "de", None])))
        if rng.random() < 0.3:
            rows.append(("New York City, " * rng.randint(1, 3) + "new YORK", "en"))
    return rows + rows[:50]


def test_collocations_equal_a_full_count(spark):
    rows = made_up_rows(1)
    table = spark.createDataFrame([(i, t, lang, "other", "other") for i, (t, lang) in enumerate(rows)], SCHEMA)
    for least, most in ((10, 2000), (3, 25)):
        assert sorted(map(tuple, collocations(table, least, most).collect())) == sorted(brute_force(rows, least, most))


def test_few_ranked_units_change_nothing(spark):
    rows = made_up_rows(2)
    table = spark.createDataFrame([(i, t, lang, "other", "other") for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, collocations(table, 5, ranked=8, tile=4, filter_bits=64).collect())) == sorted(brute_force(rows, 5, 2000))


def test_empty_tables_give_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, "", "")], SCHEMA)).count() == 0
