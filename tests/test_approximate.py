"""Approximate analytics against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finmart import jobs
from finmart.plans.warehouse import Warehouse
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_cards_within_bounds(spark, scale):
    root = data_root(scale)
    stg = Warehouse(spark, root).stg_transactions.where(F.col("transaction_date").isNotNull())
    keys = ["merchant_name", "year_number", "month_number"]
    exact = stg.groupBy(
        "merchant_name", F.year("transaction_date").alias("year_number"), F.month("transaction_date").alias("month_number")
    ).agg(F.count_distinct("card_number").alias("exact"))
    got = jobs.distinct_cards_per_merchant_month(spark, root)
    joined = exact.join(got, [exact[k].eqNullSafe(got[k]) for k in keys], "full_outer").collect()
    assert joined and all(r.exact is not None and r.approx_cards is not None for r in joined)
    for r in joined:
        if r.exact <= 100:
            assert r.approx_cards == r.exact, r
        else:
            assert abs(r.approx_cards - r.exact) <= 0.05 * r.exact, r


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_rank_error(spark, scale):
    root = data_root(scale)
    stg = Warehouse(spark, root).stg_transactions.where(F.col("transaction_amount").isNotNull())
    amounts: dict = {}
    for r in stg.select("category", "transaction_amount").collect():
        amounts.setdefault(r.category, []).append(r.transaction_amount)
    got = jobs.amount_quantiles_by_category(spark, root).collect()
    assert {r.category for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.category])
        n = len(values)
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            assert v in values
            lo = sum(1 for x in values if x < v) / n
            hi = sum(1 for x in values if x <= v) / n
            # Some position of v in the sorted group lies within 0.01 of q.
            assert lo - 0.01 <= q <= hi + 0.01, (r.category, q, v, lo, hi)


def test_classifier_scores_every_transaction(spark):
    from finmart.plans import classifier

    root = data_root("sf0.1")
    w = Warehouse(spark, root)
    result = classifier.train_and_score(w.stg_transactions)
    scored = result.scored
    assert scored.count() == w.stg_transactions.count()
    probs = scored.agg(F.min("fraud_probability"), F.max("fraud_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    # Held-out ranking is better than chance on the labelled feed.
    assert result.holdout_auc is not None and result.holdout_auc > 0.5
