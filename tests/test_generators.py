"""Surrogate keys and load-test generators: exact keys, value shares,
referential integrity and independence from how the work is split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paystar.operators.keys import dense_keys
from paystar.operators.synth import build_calendar
from paystar.plans import generators
from paystar.sources.tables import read_star
from tests.conftest import assert_matches_sql, assert_rows_match, data_dir, rows_of_spark


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_surrogate_keys_match_sql(spark, size):
    location = data_dir(size)
    assert_matches_sql(generators.run_surrogate_keys(spark, location), location, generators.SURROGATE_KEYS_SQL)


@pytest.mark.parametrize("ranges", [1, 3, 50])
def test_dense_keys_do_not_depend_on_ranges(spark, ranges):
    # Made-up keys with gaps, repeats and a NULL.
    df = spark.createDataFrame([(k,) for k in [40, 7, 7, 1000, None, 3, 999, 41, 5]], "k long")
    got = {r.k: r.new_key for r in dense_keys(df, "k", ranges=ranges).collect()}
    assert got == {3: 1, 5: 2, 7: 3, 40: 4, 41: 5, 999: 6, 1000: 7}


@pytest.mark.parametrize("ranges", [1, 3, 50])
def test_dense_keys_on_strings_do_not_depend_on_ranges(spark, ranges):
    # Made-up codes with repeats, a NULL, an empty string and mixed case.
    codes = ["m-10", "M-2", "m-10", "", None, "a", "m-2", "zz", "a", "b"]
    df = spark.createDataFrame([(c,) for c in codes], "k string")
    got = {r.k: r.new_key for r in dense_keys(df, "k", ranges=ranges).collect()}
    expected = {c: i + 1 for i, c in enumerate(sorted({c for c in codes if c is not None}))}
    assert got == expected


def _share(df, column, value):
    return df.where(F.col(column) == value).count() / df.count()


def test_synthesized_merchants(spark):
    location = data_dir("sf0.01")
    df = generators.run_synthesize_merchants(spark, location).cache()
    assert df.count() == 10000 and df.select("merchant_key").distinct().count() == 10000
    for category in ["Fast Food", "Retail", "Grocery", "Travel", "Entertainment", "healthcare", "Fuel", "Online"]:
        assert abs(_share(df, "business_category", category) - 0.125) <= 0.02
    for country in ["Bulgaria", "Germany", "France", "Netherlands", "Italy", "Spain"]:
        assert abs(_share(df, "country", country) - 1 / 6) <= 0.02
    banks = read_star(spark, location).banks
    assert df.join(banks, "bank_key", "left_anti").count() == 0
    assert df.where(F.length("merchant_name") > 200).count() == 0


def test_synthesized_cards(spark):
    location = data_dir("sf0.01")
    df = generators.run_synthesize_cards(spark, location).cache()
    assert df.count() == 10000
    assert abs(_share(df, "card_type", "premium") - 0.5) <= 0.02
    for status, share in [("active", 0.7), ("frozen", 0.1), ("cancelled", 0.1), ("expired", 0.1)]:
        assert abs(_share(df, "card_status", status) - share) <= 0.02
    star = read_star(spark, location)
    assert df.join(star.customers, "customer_key", "left_anti").count() == 0
    networks = {r.card_network for r in star.cards.select("card_network").distinct().collect()}
    assert {r.card_network for r in df.select("card_network").distinct().collect()} <= networks
    assert df.where(F.col("expiry_date") != F.add_months("date_issued", 36)).count() == 0


def test_synthesized_transactions_are_priced_and_split_independent(spark):
    location = data_dir("sf0.01")
    df = generators.run_synthesize_transactions(spark, location, n=20000).cache()
    assert df.count() == 20000
    fraud = df.where(F.col("fraud_loss") > 0)
    assert abs(fraud.count() / 20000 - 0.02) <= 0.003
    assert df.where(F.col("is_chargeback") & ~(F.col("fraud_loss") > 0)).count() == 0
    assert abs(_share(df.where(F.col("fraud_loss") > 0), "is_chargeback", True) - 0.6) <= 0.1
    assert df.where(F.col("transaction_amount").between(5, 5000)).count() == 20000
    star = read_star(spark, location)
    priced = df.join(star.schemes, "scheme_key")
    assert priced.where(F.col("interchange_fee") != F.round(F.col("transaction_amount") * F.col("interchange_rate"), 2)
                        ).count() == 0
    for key, dim in [("customer_key", star.customers), ("card_key", star.cards), ("merchant_key", star.merchants),
                     ("date_key", star.dates)]:
        assert df.join(dim, key, "left_anti").count() == 0
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = generators.run_synthesize_transactions(spark, location, n=20000)
        assert_rows_match(rows_of_spark(other), rows_of_spark(df))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_build_calendar_reproduces_the_date_dimension(spark):
    dates = read_star(spark, data_dir("sf0.01")).dates
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    built = build_calendar(spark, first, last)
    assert built.columns == dates.columns
    assert sorted(built.collect()) == sorted(dates.collect())


def test_build_calendar_edges(spark):
    rows = build_calendar(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 2)).orderBy("date_key").collect()
    assert [(r.date_key, r.day, r.month, r.quarter) for r in rows] == [(1, 28, 2, 1), (2, 29, 2, 1), (3, 1, 3, 1),
                                                                       (4, 2, 3, 1)]
    assert [r.is_weekend for r in rows] == [False, False, False, True]
    assert build_calendar(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1)).count() == 0


def test_synthesized_customers(spark):
    location = data_dir("sf0.01")
    df = generators.run_synthesize_customers(spark, location).cache()
    given = read_star(spark, location).customers.select("customer_key").distinct().count()
    assert df.count() == 10 * given and df.select("customer_key").distinct().count() == 10 * given
    assert abs(_share(df, "is_blocked", True) - 0.05) <= 0.01
    assert df.where(~F.col("is_blocked") & F.col("block_reason").isNotNull()).count() == 0
    reasons = {r.block_reason for r in df.where("is_blocked").select("block_reason").distinct().collect()}
    assert reasons == {"fraud", "AML flag", "KYC failure", None}
    required = [c for c in df.columns if c != "block_reason"]
    assert df.where(" OR ".join(f"{c} IS NULL" for c in required)).count() == 0
    assert df.where(F.length("email") > 100).count() == 0
    assert df.select("email").distinct().count() == df.count()


def test_synthesized_banks(spark):
    location = data_dir("sf0.01")
    df = generators.run_synthesize_banks(spark, location, scale=300).cache()
    assert df.count() == df.select("bank_key").distinct().count() >= 300
    for bank_type in ["issuer", "acquirer", "both"]:
        assert abs(_share(df, "bank_type", bank_type) - 1 / 3) <= 0.05
    assert {r.country for r in df.select("country").distinct().collect()} == {
        "Bulgaria", "Germany", "France", "Netherlands", "Italy", "Spain"}
    assert df.where(F.col("bank_name").isNull()).count() == 0
