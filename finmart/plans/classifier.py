"""A fraud classifier trained on labelled transactions.

Features are built with built-in expressions from the staged transactions:
log amount, the amount relative to the card's mean, hour of day, weekday,
cardholder age, home-to-merchant distance, log city population, and the
category and gender as one-hot vectors. A class-weighted logistic regression
(Spark ML, trained with distributed gradient steps) learns from labelled rows
outside a hashed holdout and scores every transaction.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.plans.analytics import great_circle_km
from finmart.plans.dimensions import DEFAULT_AS_OF
from finmart.storage import TableStore

NUMERIC_FEATURES_ALL = [
    "log_amount",
    "amount_vs_card_mean",
    "hour_of_day",
    "day_of_week",
    "age_years",
    "distance_km",
    "log_city_pop",
]
NUMERIC_FEATURES = NUMERIC_FEATURES_ALL
CATEGORICAL_FEATURES = ["category", "gender"]
# Share of labelled rows held out for evaluation, chosen by a hash of the
# transaction number so the split does not depend on partitioning.
HOLDOUT_SHARE = 0.2


@dataclass
class FraudModel:
    model: PipelineModel
    holdout_auc: float | None
    scored: DataFrame


def features(stg: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    amount = F.col("transaction_amount").cast("double")
    card_stats = stg.where(F.col("card_number").isNotNull()).groupBy("card_number").agg(
        F.avg(amount).alias("__card_mean")
    )
    base = stg.select(
        "trans_num",
        "card_number",
        "transaction_at",
        "is_fraud",
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.hour("transaction_at").cast("double").alias("hour_of_day"),
        F.weekday("transaction_at").cast("double").alias("day_of_week"),
        (F.lit(as_of.year) - F.year("date_of_birth")).cast("double").alias("age_years"),
        great_circle_km(F.col("latitude"), F.col("longitude"), F.col("merchant_latitude"), F.col("merchant_longitude")).alias(
            "distance_km"
        ),
        F.log1p(F.greatest(F.col("city_pop").cast("double"), F.lit(0.0))).alias("log_city_pop"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce("gender", F.lit("U")).alias("gender"),
    )
    joined = base.join(card_stats, "card_number", "left").withColumn(
        "amount_vs_card_mean", F.log1p(F.greatest(F.exp(F.col("log_amount")) - 1, F.lit(0.0))) - F.log1p(F.greatest(F.col("__card_mean"), F.lit(0.0)))
    ).drop("__card_mean")
    # Missing numbers become 0 with the model's intercept absorbing the shift.
    return joined.fillna(0.0, subset=NUMERIC_FEATURES_ALL)


def _holdout(trans_num: str = "trans_num"):
    bucket = F.abs(F.xxhash64(F.coalesce(F.col(trans_num), F.lit("")))) % 1000
    return bucket < int(HOLDOUT_SHARE * 1000)


def train_and_score(
    stg: DataFrame, as_of: dt.date = DEFAULT_AS_OF, max_iter: int = 50, store: TableStore | None = None
) -> FraudModel:
    """Train on the labelled rows and score all of them.

    Training, evaluation and scoring each pass over the features; with a ``store`` they are
    written there first, so that staging runs once."""
    feats = features(stg, as_of).withColumn("in_holdout", _holdout())
    if store is not None:
        feats = store.write("fraud_classifier_features", feats)
    labelled = feats.where(F.col("is_fraud").isin(0, 1)).withColumn("label", F.col("is_fraud").cast("double"))
    train = labelled.where(~F.col("in_holdout"))
    # Balance the classes: each class carries half of the total weight.
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    w_pos = 0.5 / rate if rate > 0 else 1.0
    w_neg = 0.5 / (1 - rate) if rate < 1 else 1.0
    train = train.withColumn("weight", F.when(F.col("label") == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))

    stages = []
    for c in CATEGORICAL_FEATURES:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    stages.append(
        VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features")
    )
    stages.append(
        LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter, regParam=0.01
        )
    )
    model = Pipeline(stages=stages).fit(train)

    scored_all = model.transform(feats)
    scored = scored_all.select(
        "trans_num",
        "card_number",
        "transaction_at",
        "is_fraud",
        vector_to_array("probability")[1].alias("fraud_probability"),
        "in_holdout",
    )
    auc = None
    holdout = model.transform(labelled.where(F.col("in_holdout")))
    if holdout.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(holdout)
    return FraudModel(model, auc, scored)
