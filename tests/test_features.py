"""Training features against SQL that looks each history up on its own."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from paystar.plans import features
from paystar.schemas import FACT_TRANSACTIONS
from paystar.sources.tables import read_raw_table
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_features_match_sql(spark, size):
    assert_matches_sql(features.run_fraud_training_features(spark, data_dir(size)), data_dir(size), features.FRAUD_TRAINING_FEATURES_SQL)


def test_records_are_shuffled_once(spark, capsys):
    records, dates = (read_raw_table(spark, data_dir("sf0.001"), name) for name in ["fact_transactions", "dim_date"])
    capsys.readouterr()
    features.fraud_training_features(records, dates).explain()
    shuffles = [line.split("Exchange ")[1].split(", [plan_id")[0] for line in capsys.readouterr().out.splitlines()
                if "Exchange hashpartitioning(transaction_id" in line]
    assert len(shuffles) == 3 and len({re.sub(r"#\d+L?", "", line) for line in shuffles}) == 1


def test_histories_are_split_into_days_after_the_shuffle(spark, capsys):
    records, dates = (read_raw_table(spark, data_dir("sf0.001"), name) for name in ["fact_transactions", "dim_date"])
    capsys.readouterr()
    features.fraud_training_features(records, dates).explain()
    plan = capsys.readouterr().out.splitlines()
    below = [plan[i + 1].split("+- ")[1] for i, step in enumerate(plan) if "Generate inline" in step]
    assert [re.sub(r"#\d+L?, \d+\).*", "", step) for step in below] == ["Exchange hashpartitioning(card_key", "Exchange hashpartitioning(merchant_key"]


def test_histories_with_copies_and_missing_keys(spark):
    # Made-up records (transaction, card, merchant, day), loaded on their day; the first comes twice.
    made = [(1, 7, 5, 1), (1, 7, 5, 1), (2, None, 5, 1), (3, 7, 5, 3), (4, 7, None, 3)]
    one = Decimal("1.00")
    rows = [(t, 1, card, merchant, 1, 1, day, one, one, one, one, None, False, dt.datetime(2024, 1, day, 9, tzinfo=dt.timezone.utc)) for t, card, merchant, day in made]
    dates = spark.createDataFrame([(i, dt.date(2024, 1, i)) for i in range(1, 10)], "date_key long, date date")
    found = features.fraud_training_features(spark.createDataFrame(rows, FACT_TRANSACTIONS), dates).collect()
    assert sorted((r.transaction_id, r.card_transactions, r.card_amount, r.merchant_transactions) for r in found) == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 1, 1, 2), (4, 1, 1, 0)]
