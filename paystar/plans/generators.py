"""Jobs that derive surrogate keys and load-test tables from the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.keys import dense_keys
from paystar.operators.synth import (synthesize_banks, synthesize_cards, synthesize_customers, synthesize_merchants,
                                     synthesize_transactions)
from paystar.sources.tables import read_star


def run_surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Dense keys 1..n for the distinct customers, in order of their source key."""
    return dense_keys(read_star(spark, location).customers, "customer_key")


def _scaled_size(df: DataFrame, key: str, scale: int) -> int:
    """``scale`` times the number of distinct keys of ``df`` (one number reaches the driver)."""
    return scale * df.select(key).where(F.col(key).isNotNull()).distinct().count()


def run_synthesize_banks(spark: SparkSession, location: str, scale: int = 10, seed: int = 1) -> DataFrame:
    """A bank table ``scale`` times the size of the given one."""
    return synthesize_banks(spark, _scaled_size(read_star(spark, location).banks, "bank_key", scale), seed)


def run_synthesize_customers(spark: SparkSession, location: str, scale: int = 10, seed: int = 1) -> DataFrame:
    """A customer table ``scale`` times the size of the given one."""
    return synthesize_customers(spark, _scaled_size(read_star(spark, location).customers, "customer_key", scale),
                                seed)


def run_synthesize_merchants(spark: SparkSession, location: str, n: int = 10000, seed: int = 1) -> DataFrame:
    return synthesize_merchants(read_star(spark, location).banks, n, seed)


def run_synthesize_cards(spark: SparkSession, location: str, n: int = 10000, seed: int = 1) -> DataFrame:
    star = read_star(spark, location)
    return synthesize_cards(star.customers, star.cards, n, seed)


def run_synthesize_transactions(spark: SparkSession, location: str, n: int = 100000, seed: int = 1) -> DataFrame:
    star = read_star(spark, location)
    return synthesize_transactions(star.customers, star.cards, star.merchants, star.banks, star.schemes, star.dates,
                                   n, seed)


SURROGATE_KEYS_SQL = """
SELECT customer_key, dense_rank() OVER (ORDER BY customer_key) AS new_key
FROM (SELECT DISTINCT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)
"""
