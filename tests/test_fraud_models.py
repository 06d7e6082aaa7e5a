"""Fraud features and classifier: long pauses, and how often the transactions are read."""

from __future__ import annotations

import datetime as dt

from finmart.plans import classifier
from finmart.plans.warehouse import Warehouse
from finmart.storage import TableStore
from tests.conftest import data_root

STAGED = (
    "trans_num string, card_number decimal(20,0), transaction_at timestamp_ntz, transaction_amount decimal(10,2), "
    "merchant_name string, is_fraud int"
)


def test_classifier_scores_from_features_written_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "model"))
    stg = Warehouse(spark, data_root("sf0.01")).stg_transactions
    scored = classifier.train_and_score(stg, max_iter=2, store=store).scored
    assert scored.inputFiles() and all("/model/fraud_classifier_features/" in f for f in scored.inputFiles())
    assert scored.count() == stg.count()
