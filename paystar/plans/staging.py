"""Staging layer: the raw tables as views, unstored.

Six views pass their table through unchanged; the transaction view drops
``loaded_at`` and the date view prefixes its parts with ``transaction_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.schemas import FACT_COLUMNS
from paystar.sources.tables import Star, read_star


def stg_transactions(fact: DataFrame) -> DataFrame:
    return fact.select(*FACT_COLUMNS)


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_key", "first_name", "last_name", "email", "telephone",
                            "city", "country", "is_blocked", "block_reason")


def stg_cards(cards: DataFrame) -> DataFrame:
    return cards.select("card_key", "card_type", "card_network", "currency", "card_status",
                        "date_issued", "expiry_date", "customer_key")


def stg_merchants(merchants: DataFrame) -> DataFrame:
    return merchants.select("merchant_key", "merchant_name", "business_category", "city",
                            "country", "bank_key")


def stg_banks(banks: DataFrame) -> DataFrame:
    return banks.select("bank_key", "bank_name", "country", "bank_type")


def stg_schemes(schemes: DataFrame) -> DataFrame:
    return schemes.select("scheme_key", "scheme_name", "region", "interchange_rate")


def stg_dates(dates: DataFrame) -> DataFrame:
    return dates.select(
        "date_key",
        F.col("date").alias("transaction_date"),
        F.col("day").alias("transaction_day"),
        F.col("month").alias("transaction_month"),
        F.col("quarter").alias("transaction_quarter"),
        F.col("year").alias("transaction_year"),
        "is_weekend",
    )


def staging_views(star: Star) -> dict[str, DataFrame]:
    """The seven staging views, by name."""
    return {
        "stg_transactions": stg_transactions(star.fact),
        "stg_customers": stg_customers(star.customers),
        "stg_cards": stg_cards(star.cards),
        "stg_merchants": stg_merchants(star.merchants),
        "stg_banks": stg_banks(star.banks),
        "stg_schemes": stg_schemes(star.schemes),
        "stg_dates": stg_dates(star.dates),
    }


def publish_views(views: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames to SQL users as temporary views; nothing is stored."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def run_staging_views(spark: SparkSession, location: str) -> DataFrame:
    """Publish the seven staging views and return the date view."""
    publish_views(staging_views(read_star(spark, location)))
    return spark.table("stg_dates")


# DuckDB statement giving the date staging view.
STAGING_DATES_SQL = """
SELECT date_key, "date" AS transaction_date, "day" AS transaction_day, "month" AS transaction_month,
       quarter AS transaction_quarter, "year" AS transaction_year, is_weekend
FROM dim_date
"""
