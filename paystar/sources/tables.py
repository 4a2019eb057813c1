"""Scan the seven raw payment tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystar.schemas import FACT_SETTLEMENTS, RAW_TABLES
from paystar.session import fit_shuffles


def table_path(location: str, name: str) -> str:
    """Path of one raw table below ``location``: ``<location>/<name>.parquet``."""
    return os.path.join(location, f"{name}.parquet")


def read_raw_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Lazily scan one raw table with its declared schema.

    The scan is columnar: Catalyst prunes the columns a plan does not use and
    pushes filters into the Parquet reader.  The session's shuffles are fitted to
    the table's size.
    """
    return fit_shuffles(spark.read.schema(RAW_TABLES[name]).parquet(table_path(location, name)))


def read_settlements(spark: SparkSession, location: str) -> DataFrame:
    """The card schemes' postings, one row for each: some are delivered twice as exact copies."""
    return fit_shuffles(spark.read.schema(FACT_SETTLEMENTS).parquet(table_path(location, "fact_settlements"))).distinct()


@dataclass(frozen=True)
class Star:
    """The payment star: one fact and six dimensions, all lazy DataFrames."""

    fact: DataFrame
    customers: DataFrame
    cards: DataFrame
    merchants: DataFrame
    banks: DataFrame
    schemes: DataFrame
    dates: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, STAR_FIELDS[name])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_FIELDS}


# Raw table name -> attribute of ``Star``.
STAR_FIELDS = {
    "fact_transactions": "fact",
    "dim_customer": "customers",
    "dim_card": "cards",
    "dim_merchant": "merchants",
    "dim_bank": "banks",
    "dim_scheme": "schemes",
    "dim_date": "dates",
}


def read_star(spark: SparkSession, location: str) -> Star:
    """Scan all seven raw tables found under ``location``."""
    frames = {attr: read_raw_table(spark, location, name) for name, attr in STAR_FIELDS.items()}
    return Star(**frames)


def star_from_tables(tables: dict[str, DataFrame]) -> Star:
    """Build a ``Star`` from DataFrames keyed by raw table name."""
    return Star(**{STAR_FIELDS[name]: df for name, df in tables.items()})
