"""Fraud networks and points of purchase against SQL and small built graphs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from paystar.operators.components import connected_components
from paystar.plans import investigations
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_fraud_networks_match_sql(spark, size):
    location = data_dir(size)
    assert_matches_sql(investigations.run_fraud_networks(spark, location), location, investigations.FRAUD_NETWORKS_SQL)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_common_point_of_purchase_matches_sql(spark, size):
    location = data_dir(size)
    assert_matches_sql(investigations.run_common_point_of_purchase(spark, location), location,
                       investigations.COMMON_POINT_OF_PURCHASE_SQL)


def test_chain_hub_and_lone_nodes(spark):
    # Made-up graph: a chain of 1,000 links in random order, a hub with 100,000 links, a node linked to itself.
    chain = [(i, i + 1) for i in range(1_000)]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*chain, (5, 4), (-7, -7), (None, 3)], "a long, b long").unionByName(
        spark.range(100_000).selectExpr("5000000 as a", "id + 6000000 as b"))
    found = {r.component: r["count"] for r in connected_components(links).groupBy("component").count().collect()}
    assert found == {0: 1_001, 5_000_000: 100_001, -7: 1}


def test_networks_add_up_and_keep_member_types_apart(spark):
    # Made-up frauds: customers 1 and 2 share card 9, customer 9 has a card of its own, the others connect nobody.
    rows = [(1, 9, "5.00"), (2, 9, "1.00"), (2, 9, "1.00"), (9, 1, "2.00"), (1, 1, "0.00"), (9, None, "3.00"), (None, 9, "4.00"), (2, 1, None)]
    fact = spark.createDataFrame([(c, k, loss and Decimal(loss)) for c, k, loss in rows],
                                 "customer_key long, card_key long, fraud_loss decimal(10,2)")
    found = sorted(tuple(r) for r in investigations.fraud_networks(fact).collect())
    assert found == [("card", 1, 9, 1, 1, 1, Decimal("2.00")), ("card", 9, 1, 2, 1, 3, Decimal("7.00")),
                     ("customer", 1, 1, 2, 1, 3, Decimal("7.00")), ("customer", 2, 1, 2, 1, 3, Decimal("7.00")),
                     ("customer", 9, 9, 1, 1, 1, Decimal("2.00"))]
    assert investigations.fraud_networks(fact.limit(0)).collect() == []


def test_busy_card_and_window_ends(spark):
    # Made-up use of cards: card 1 pays 10,000 times at merchant 10, then fraud strikes elsewhere on the last day
    # of the window; card 2's fraud is at the merchant itself, card 3's one day too late, card 4's on the same day.
    first = dt.date(2024, 1, 1)
    dates = spark.createDataFrame([(i, first + dt.timedelta(i)) for i in range(60)], "date_key long, date date")
    merchants = spark.createDataFrame([(10, "a"), (11, "a"), (12, "b")], "merchant_key long, merchant_name string")
    lost = Decimal("1.00")
    rows = [(1, 10, 0, None)] * 10_000 + [(1, 11, 30, lost), (2, 10, 0, None), (2, 10, 5, lost), (3, 10, 0, None), (3, 12, 31, lost),
                                         (4, 10, 3, Decimal(0)), (4, 12, 3, lost), (4, 99, 4, lost), (None, 10, 3, None)]
    fact = spark.createDataFrame(rows, "card_key long, merchant_key long, date_key long, fraud_loss decimal(10,2)")
    found = investigations.common_point_of_purchase(fact, merchants, dates).collect()
    assert [tuple(r) for r in found] == [(10, "a", 4, 1, 0.25)]
