"""Fraud scoring: the pipeline learns a planted signal and scores every row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paystar.plans import risk
from paystar.schemas import DIM_CARD, DIM_CUSTOMER, DIM_DATE, DIM_MERCHANT, FACT_TRANSACTIONS
from paystar.sources.tables import Star, read_star
from tests.conftest import data_dir


def _planted_star(spark, n=4000):
    """Made-up star where fraud happens only at 'Online' merchants, with noise."""
    merchants = spark.createDataFrame(
        [(1, "Shop A", "Online", "City", "Spain", 1), (2, "Shop B", "Grocery", "City", "Spain", 1),
         (3, "Shop C", "Fuel", "City", "Italy", 1)], DIM_MERCHANT)
    cards = spark.createDataFrame([(1, "normal", "Corvex", "EUR", "active", dt.date(2021, 1, 1),
                                    dt.date(2024, 1, 1), 1)], DIM_CARD)
    customers = spark.createDataFrame([(1, "A", "B", "a@b", "1", "C", "Spain", False, None)], DIM_CUSTOMER)
    dates = spark.createDataFrame([(1, dt.date(2023, 1, 2), 2, 1, 1, 2023, False)], DIM_DATE)
    rows = []
    for i in range(1, n + 1):
        merchant = 1 + i % 3
        fraud = (merchant == 1 and i % 4 != 0) or (i % 97 == 0)
        rows.append((i, 1, 1, merchant, 1, 1, 1, Decimal("100.00"), Decimal("2.00"), Decimal("0.30"),
                     Decimal("1.0000"), Decimal("10.00") if fraud else Decimal("0.00"), False,
                     dt.datetime(2023, 1, 3)))
    fact = spark.createDataFrame(rows, FACT_TRANSACTIONS)
    return Star(fact=fact, customers=customers, cards=cards, merchants=merchants, banks=customers.limit(0),
                schemes=customers.limit(0), dates=dates)


def test_learns_planted_signal(spark):
    scored = risk.fraud_risk_scoring(_planted_star(spark))
    assert scored.count() == 4000
    assert risk.holdout_auc(scored) > 0.9


def test_scores_every_current_transaction(spark):
    location = data_dir("sf0.01")
    scored = risk.run_fraud_risk_scoring(spark, location)
    star = read_star(spark, location)
    assert scored.count() == star.fact.select("transaction_id").distinct().count()
    bad = scored.where(F.col("fraud_probability").isNull() | (F.col("fraud_probability") < 0)
                       | (F.col("fraud_probability") > 1))
    assert bad.count() == 0
