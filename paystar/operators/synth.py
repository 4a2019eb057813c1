"""Load-test tables of any size, generated where they are used.

Every value is drawn from a hash of (seed, purpose, row id), so the same
parameters give the same rows however the work is split, and no list of keys
is collected: a foreign key is drawn as a position among the parent's
distinct keys and looked up with a join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.calendar import is_weekend, plus_years
from paystar.functions.pricing import expected_interchange_fee, expected_scheme_fee
from paystar.operators.keys import dense_keys

# Merchant business categories ("healthcare" is lower case in the source data).
CATEGORIES = ["Fast Food", "Retail", "Grocery", "Travel", "Entertainment", "healthcare", "Fuel", "Online"]
# Countries of banks and merchants, one per regional role.
COUNTRIES = ["Bulgaria", "Germany", "France", "Netherlands", "Italy", "Spain"]
# Card types and billing currencies.
CARD_TYPES = ["normal", "premium"]
CURRENCIES = ["BGN", "EUR", "USD"]
# Card statuses with their weights in percent.
CARD_STATUS_WEIGHTS = [("active", 70), ("frozen", 10), ("cancelled", 10), ("expired", 10)]
# Words that make up invented merchant and city names.
NAME_WORDS = ["Blue", "Golden", "Urban", "Coastal", "Northern", "Royal", "Green", "Silver", "Bright", "Old"]
NAME_NOUNS = ["Market", "Bistro", "Outlet", "Traders", "Station", "Corner", "House", "Depot", "Works", "Hub"]
CITY_PARTS = ["Riverton", "Hillcrest", "Lakeside", "Brookfield", "Fairview", "Ashford", "Milton", "Westwood"]
# Bank types and the words of invented bank names.
BANK_TYPES = ["issuer", "acquirer", "both"]
BANK_SUFFIXES = ["Bank", "Savings", "Trust", "Credit"]
# Share of blocked customers, and a blocked customer's reason (None: no reason recorded).
BLOCKED_SHARE = 0.05
BLOCK_REASONS = ["fraud", "AML flag", "KYC failure", None]
# Customers may live anywhere; these are the countries generated.
CUSTOMER_COUNTRIES = ["Austria", "Bulgaria", "France", "Germany", "Greece", "Ireland", "Italy", "Netherlands",
                      "Poland", "Portugal", "Romania", "Spain"]
# Syllables of invented first and last names.
NAME_SYLLABLES = ["ba", "ri", "zan", "ne", "no", "ra", "dor", "ton", "chi", "ka", "li", "mo", "se", "ve", "ta", "lu"]

_TWO_53 = float(2 ** 53)


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """The date dimension: one row per day from ``start`` to ``end``, both
    included, keyed from 1 in date order, with day, month, quarter, year and
    a weekend flag.  Days are generated with ``range`` on the executors, so
    a calendar of any length costs no driver-side list."""
    days = (end - start).days + 1
    date = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(max(days, 0)).select((F.col("id") + 1).alias("date_key"), date.alias("date"))
            .select("date_key", "date", F.dayofmonth("date").alias("day"), F.month("date").alias("month"),
                    F.quarter("date").alias("quarter"), F.year("date").alias("year"),
                    is_weekend(F.col("date")).alias("is_weekend")))


def uniform(seed: int, purpose: str, row: Column) -> Column:
    """A deterministic draw in [0, 1) for ``row`` and ``purpose``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), row), F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def pick(values: list[str], u: Column) -> Column:
    """Uniform choice from ``values`` by a draw ``u``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def weighted(choices: list[tuple[str, int]], u: Column) -> Column:
    """Choice by percentage weights."""
    total = sum(w for _, w in choices)
    out, edge = None, 0.0
    for value, weight in choices:
        edge += weight / total
        out = F.when(u < edge, F.lit(value)) if out is None else out.when(u < edge, F.lit(value))
    return out.otherwise(F.lit(choices[-1][0]))


def draw_key(rows: DataFrame, parent: DataFrame, parent_key: str, seed: int, purpose: str,
             name: str, row: str) -> DataFrame:
    """Add ``name``: a uniformly drawn existing value of ``parent.parent_key``."""
    index = dense_keys(parent, parent_key, "_pos")
    size = parent.select(parent_key).where(F.col(parent_key).isNotNull()).distinct().agg(F.count(F.lit(1))).scalar()
    drawn = rows.withColumn("_pos", (F.floor(uniform(seed, purpose, F.col(row)) * size) + 1).cast("bigint"))
    return drawn.join(index.withColumnRenamed(parent_key, name), "_pos").drop("_pos")


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", name)


def _invented_name(seed: int, purpose: str, key: Column, syllables: int = 3) -> Column:
    word = F.concat(*[pick(NAME_SYLLABLES, uniform(seed, f"{purpose}{i}", key)) for i in range(syllables)])
    return F.initcap(word)


def _digits(seed: int, purpose: str, key: Column, count: int) -> Column:
    return F.lpad(F.floor(uniform(seed, purpose, key) * 10 ** count).cast("bigint").cast("string"), count, "0")


def synthesize_banks(spark: SparkSession, n: int = 100, seed: int = 1) -> DataFrame:
    """Banks 1..n with invented names, a role country and a uniform bank type."""
    key = F.col("bank_key")
    name = F.concat_ws(" ", _invented_name(seed, "bank", key), pick(BANK_SUFFIXES, uniform(seed, "suffix", key)))
    return _ids(spark, n, "bank_key").select(
        "bank_key", name.alias("bank_name"), pick(COUNTRIES, uniform(seed, "country", key)).alias("country"),
        pick(BANK_TYPES, uniform(seed, "type", key)).alias("bank_type"))


def synthesize_customers(spark: SparkSession, n: int = 10000, seed: int = 1) -> DataFrame:
    """Customers 1..n with invented names and contacts; 5% are blocked, each
    with a uniformly drawn reason (possibly none)."""
    key = F.col("customer_key")
    first = _invented_name(seed, "first", key, 2)
    last = _invented_name(seed, "last", key, 3)
    email = F.concat(F.lower(first), F.lit("."), F.lower(last), key.cast("string"), F.lit("@mail.example"))
    blocked = uniform(seed, "blocked", key) < F.lit(BLOCKED_SHARE)
    reason = F.element_at(F.array(*[F.lit(r).cast("string") for r in BLOCK_REASONS]),
                          (F.floor(uniform(seed, "reason", key) * len(BLOCK_REASONS)) + 1).cast("int"))
    return _ids(spark, n, "customer_key").select(
        "customer_key", first.alias("first_name"), last.alias("last_name"), email.alias("email"),
        F.concat(F.lit("+359 555 "), _digits(seed, "phone", key, 7)).alias("telephone"),
        pick(CITY_PARTS, uniform(seed, "city", key)).alias("city"),
        pick(CUSTOMER_COUNTRIES, uniform(seed, "country", key)).alias("country"),
        blocked.alias("is_blocked"), F.when(blocked, reason).alias("block_reason"))


def synthesize_merchants(banks: DataFrame, n: int = 10000, seed: int = 1) -> DataFrame:
    """Merchants 1..n with uniform categories and countries and existing banks."""
    rows = _ids(banks.sparkSession, n, "merchant_key")
    key = F.col("merchant_key")
    name = F.concat_ws(" ", pick(NAME_WORDS, uniform(seed, "name1", key)), pick(NAME_NOUNS, uniform(seed, "name2", key)),
                       key.cast("string"))
    rows = rows.select("merchant_key", name.alias("merchant_name"),
                       pick(CATEGORIES, uniform(seed, "category", key)).alias("business_category"),
                       pick(CITY_PARTS, uniform(seed, "city", key)).alias("city"),
                       pick(COUNTRIES, uniform(seed, "country", key)).alias("country"))
    return draw_key(rows, banks, "bank_key", seed, "bank", "bank_key", "merchant_key")


def synthesize_cards(customers: DataFrame, cards: DataFrame, n: int = 10000, seed: int = 1) -> DataFrame:
    """Cards 1..n owned by existing customers, on the networks the card table
    uses, with weighted statuses and a three-year validity."""
    rows = _ids(customers.sparkSession, n, "card_key")
    key = F.col("card_key")
    issued = F.date_add(F.lit("2020-01-01").cast("date"), F.floor(uniform(seed, "issued", key) * 1461).cast("int"))
    rows = rows.select("card_key", pick(CARD_TYPES, uniform(seed, "type", key)).alias("card_type"),
                       pick(CURRENCIES, uniform(seed, "currency", key)).alias("currency"),
                       weighted(CARD_STATUS_WEIGHTS, uniform(seed, "status", key)).alias("card_status"),
                       issued.alias("date_issued"))
    networks = cards.select("card_network").where(F.col("card_network").isNotNull())
    rows = draw_key(rows, networks, "card_network", seed, "network", "card_network", "card_key")
    rows = draw_key(rows, customers, "customer_key", seed, "owner", "customer_key", "card_key")
    return rows.select("card_key", "card_type", "card_network", "currency", "card_status", "date_issued",
                       plus_years(F.col("date_issued"), 3).alias("expiry_date"), "customer_key")


def synthesize_transactions(customers: DataFrame, cards: DataFrame, merchants: DataFrame, banks: DataFrame,
                            schemes: DataFrame, dates: DataFrame, n: int = 100000, seed: int = 1) -> DataFrame:
    """Transactions 1..n with independently drawn existing keys, priced by the
    scheme rate card, with 2% fraud, chargebacks on 60% of fraud and FX on 30%."""
    rows = _ids(customers.sparkSession, n, "transaction_id")
    for parent, key, purpose in [(customers, "customer_key", "customer"), (cards, "card_key", "card"),
                                 (merchants, "merchant_key", "merchant"), (banks, "bank_key", "bank"),
                                 (schemes, "scheme_key", "scheme"), (dates, "date_key", "date")]:
        rows = draw_key(rows, parent, key, seed, purpose, key, "transaction_id")
    tid = F.col("transaction_id")
    cents = (F.floor(uniform(seed, "amount", tid) * 499501) + 500).cast("decimal(10,0)")
    amount = (cents / F.lit(100)).cast("decimal(10,2)")
    is_fraud = uniform(seed, "fraud", tid) < 0.02
    loss_share = F.lit(Decimal("0.05")) + (uniform(seed, "loss", tid) * 0.15).cast("decimal(10,6)")
    fraud_loss = F.when(is_fraud, F.round(F.col("transaction_amount") * loss_share, 2)).otherwise(F.lit(Decimal("0.00")))
    fx = F.when(uniform(seed, "fx", tid) < 0.30,
                F.lit(Decimal("0.95")) + (uniform(seed, "fx_rate", tid) * 0.9).cast("decimal(10,4)"))
    rows = rows.withColumn("transaction_amount", amount).join(
        schemes.select("scheme_key", "interchange_rate"), "scheme_key")
    return rows.select(
        "transaction_id", "customer_key", "card_key", "merchant_key", "bank_key", "scheme_key", "date_key",
        "transaction_amount",
        expected_interchange_fee(F.col("transaction_amount"), F.col("interchange_rate")).alias("interchange_fee"),
        expected_scheme_fee(F.col("transaction_amount")).alias("scheme_fee"),
        F.coalesce(fx, F.lit(Decimal("1.0000"))).cast("decimal(10,4)").alias("fx_rate"),
        fraud_loss.cast("decimal(10,2)").alias("fraud_loss"),
        (is_fraud & (uniform(seed, "chargeback", tid) < 0.60)).alias("is_chargeback"))
