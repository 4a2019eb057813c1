"""Fraud-risk scoring: a model trained on past transactions, labelled fraud
when they lost money, scores every current transaction.

Features are what is known when a payment is authorised: amount, FX use, the
merchant's category and country, the card's type, network, currency and
status, whether the customer is blocked, and the weekday.  Loss, chargeback
and load-time columns are outcomes or follow from them, so they are never
features.  Training and scoring run in Spark MLlib; the hold-out set is a
fixed hash split of transaction ids, so reruns see the same split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.current import current_transactions
from paystar.operators.joins import attach, distinct_rows
from paystar.session import checkpoint_root
from paystar.sources.tables import Star, read_star

CATEGORICAL = ["business_category", "merchant_country", "card_type", "card_network", "currency", "card_status",
               "customer_blocked", "weekday"]
NUMERIC = ["log_amount", "uses_fx", "fx_rate_value"]


def fraud_features(fact: DataFrame, star: Star) -> DataFrame:
    """One row per transaction with its label, hold-out flag and features."""
    merchants = star.merchants.select("merchant_key", "business_category",
                                      F.col("country").alias("merchant_country"))
    customers = distinct_rows(star.customers.select("customer_key", "is_blocked"))
    rows = attach(fact, merchants, "merchant_key", ["business_category", "merchant_country"])
    rows = attach(rows, star.cards, "card_key", ["card_type", "card_network", "currency", "card_status"])
    rows = attach(rows, customers, "customer_key", ["is_blocked"])
    rows = attach(rows, star.dates, "date_key", ["date"])
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    return rows.select(
        "transaction_id",
        F.when(F.col("fraud_loss").isNotNull(), (F.col("fraud_loss") > 0).cast("double")).alias("label"),
        (F.pmod(F.xxhash64("transaction_id"), F.lit(5)) == 0).alias("holdout"),
        F.log1p(F.col("transaction_amount").cast("double")).alias("log_amount"),
        (F.col("fx_rate") != 1).cast("double").alias("uses_fx"),
        F.col("fx_rate").cast("double").alias("fx_rate_value"),
        text("business_category").alias("business_category"), text("merchant_country").alias("merchant_country"),
        text("card_type").alias("card_type"), text("card_network").alias("card_network"),
        text("currency").alias("currency"), F.lower(text("card_status")).alias("card_status"),
        text("is_blocked").alias("customer_blocked"),
        F.coalesce(F.dayofweek("date").cast("string"), F.lit("unknown")).alias("weekday"))


def fraud_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               weightCol="weight", maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_fraud_model(features: DataFrame) -> PipelineModel:
    """Fit on labelled, non-hold-out rows.  Fraud is rare, so classes are
    weighted to balance: each fraud row weighs (rows / fraud rows) / 2."""
    train = features.where(F.col("label").isNotNull() & ~F.col("holdout"))
    positive_share = train.agg(F.avg("label")).scalar()
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(0.5) / positive_share)
        .otherwise(F.lit(0.5) / (F.lit(1.0) - positive_share)))
    return fraud_pipeline().fit(weighted)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features.withColumn("weight", F.lit(1.0)))
    return scored.select("transaction_id", vector_to_array("probability")[1].alias("fraud_probability"),
                         "label", "holdout")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the labelled hold-out rows."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.where(F.col("holdout") & F.col("label").isNotNull()))


def fraud_risk_scoring(star: Star) -> DataFrame:
    """Train on the current fact and score every current transaction.

    Fitting reads the features several times (category indexing, class
    shares, the optimiser's cached pass, scoring), so they are computed once
    and saved with ``checkpoint()`` in the shared checkpoint folder rather than
    re-running the deduplication and joins for every pass.
    """
    checkpoint_root(star.fact.sparkSession)
    features = fraud_features(current_transactions(star.fact), star).checkpoint()
    model = train_fraud_model(features)
    return score(model, features)


def run_fraud_risk_scoring(spark: SparkSession, location: str) -> DataFrame:
    return fraud_risk_scoring(read_star(spark, location))
