"""Customer and merchant profiles against SQL statements and small built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paystar.plans import profiles
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_customer_spend_profile_matches_sql(spark, size):
    location = data_dir(size)
    assert_matches_sql(profiles.run_customer_spend_profile(spark, location), location,
                       profiles.CUSTOMER_SPEND_PROFILE_SQL)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_merchant_chargeback_ranking_matches_sql(spark, size):
    location = data_dir(size)
    assert_matches_sql(profiles.run_merchant_chargeback_ranking(spark, location), location,
                       profiles.MERCHANT_CHARGEBACK_RANKING_SQL, ordered=True)


def test_ranking_ties_threshold_and_unknown_merchants(spark):
    # Made-up transactions: merchants 1 and 2 tie at 50%, merchant 3 has no
    # chargeback, merchant 4 is below the threshold, merchant 9 is unknown and
    # one row has no merchant.
    rows = [(1, True), (1, False), (2, True), (2, False), (3, False), (3, False), (4, True),
            (9, True), (9, True), (None, True)]
    fact = spark.createDataFrame(rows, "merchant_key long, is_chargeback boolean")
    merchants = spark.createDataFrame([(k, f"m{k}", "Retail") for k in [1, 2, 3, 4]],
                                      "merchant_key long, merchant_name string, business_category string")
    got = [(r.merchant_key, r.chargeback_rate_pct, r.chargeback_rank, r.meets_minimum)
           for r in profiles.merchant_chargeback_ranking(fact, merchants, min_transactions=2).collect()]
    assert got == [(1, Decimal("50.00"), 1, True), (2, Decimal("50.00"), 1, True), (3, Decimal("0.00"), 2, True),
                   (4, Decimal("100.00"), None, False)]


def test_customer_profile_null_losses_and_missing_days(spark):
    # Made-up rows: customer 1 has one NULL loss and one row on a day missing
    # from the calendar; customer 2 has only NULL losses.
    schema = ("customer_key long, date_key long, transaction_amount decimal(12,2), interchange_fee decimal(12,2), "
              "scheme_fee decimal(12,2), fraud_loss decimal(12,2)")
    fact = spark.createDataFrame([
        (1, 1, Decimal("10.00"), Decimal("2.00"), Decimal("0.50"), Decimal("0.00")),
        (1, 2, Decimal("20.00"), Decimal("3.00"), Decimal("0.50"), None),
        (1, 99, Decimal("30.00"), Decimal("4.00"), Decimal("1.00"), Decimal("5.00")),
        (2, 1, Decimal("5.00"), Decimal("1.00"), Decimal("0.25"), None),
    ], schema)
    customers = spark.createDataFrame([(1, False), (1, False), (2, True)], "customer_key long, is_blocked boolean")
    dates = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "date_key long, date date")
    got = {r.customer_key: r for r in profiles.customer_spend_profile(fact, customers, dates).collect()}
    one, two = got[1], got[2]
    assert (one.transaction_count, one.total_amount, one.fraud_loss, one.net_revenue) == (
        3, Decimal("60.00"), Decimal("5.00"), Decimal("-0.50"))
    assert (one.fraudulent_transactions, one.first_transaction_date, one.last_transaction_date) == (
        1, dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    assert two.is_blocked and two.fraud_loss is None and two.net_revenue is None
