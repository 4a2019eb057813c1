"""Marts: the published fact, six dimensions, the enriched view and two
stored summaries.

The fact mart is built from the staging transactions alone: no dimension is
joined, so no dimension row can add or remove a transaction.  The summaries
aggregate by key before joining their dimension, so the join sees one row per
key and a hot merchant is collapsed by the partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.calendar import year_month_label
from paystar.functions.money import is_fraud, percent, row_net_revenue
from paystar.operators.current import current_transactions
from paystar.operators.joins import attach, distinct_rows
from paystar.plans import staging
from paystar.plans.sqlparts import CURRENT_FACT_CTE, percent_sql
from paystar.sources.catalog import new_database, replace_table
from paystar.sources.tables import Star, read_star

FCT_COLUMNS = [
    "transaction_id", "transaction_amount", "interchange_fee", "scheme_fee", "fx_rate",
    "fraud_loss", "is_chargeback", "net_revenue", "is_fraud", "customer_key", "card_key",
    "merchant_key", "bank_key", "scheme_key", "date_key",
]


def fct_transactions(stg_fact: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Current transactions with row-level net revenue and the fraud flag, and
    the columns ``also`` of their records.

    Whole records are shuffled once as they are: grouped before that, almost
    none would go and each column would take its load time along.
    """
    current = current_transactions(stg_fact.repartition("transaction_id")) if "loaded_at" in stg_fact.columns else stg_fact
    return current.select(
        *[c for c in FCT_COLUMNS[:7]],
        row_net_revenue().alias("net_revenue"),
        is_fraud().alias("is_fraud"),
        *FCT_COLUMNS[9:],
        *also,
    )


def dim_merchant(stg: DataFrame) -> DataFrame:
    """Merchants with ``merchant_display_name`` = ``name (key)``, which tells
    namesakes apart; a NULL name counts as empty text."""
    display = F.concat_ws("", F.col("merchant_name"), F.lit(" ("), F.col("merchant_key").cast("string"), F.lit(")"))
    return stg.select("merchant_key", "merchant_name", display.alias("merchant_display_name"),
                      "business_category", "city", "country", "bank_key")


def dim_scheme(stg: DataFrame) -> DataFrame:
    """Schemes with ``scheme_display_name`` = ``name (region)``; the rate is dropped."""
    display = F.concat_ws("", F.col("scheme_name"), F.lit(" ("), F.col("region"), F.lit(")"))
    return stg.select("scheme_key", "scheme_name", "region", display.alias("scheme_display_name"))


def dim_date(stg_dates: DataFrame) -> DataFrame:
    """Calendar with prefixed parts and the sortable ``YYYY-MM`` label."""
    return stg_dates.select(
        "date_key", "transaction_date", "transaction_day", "transaction_month", "transaction_quarter",
        "transaction_year",
        year_month_label("transaction_year", "transaction_month").alias("transaction_year_month"),
        "is_weekend",
    )


def dim_card(stg: DataFrame) -> DataFrame:
    """Cards without the owner key: customers are reached through the fact."""
    return stg.select("card_key", "card_type", "card_network", "currency", "card_status",
                      "date_issued", "expiry_date")


def dim_customer(stg: DataFrame) -> DataFrame:
    """Customers, blocked ones included; rows exported twice appear once."""
    return distinct_rows(stg)


def dim_bank(stg: DataFrame) -> DataFrame:
    return distinct_rows(stg)


def transactions_enriched(star: Star) -> DataFrame:
    """Every current transaction widened with its dimension attributes.

    Six left joins on the fact's own keys: unmatched or NULL keys give NULL
    attributes and every transaction stays exactly once.  The customer's full
    name is ``first + ' ' + last`` with NULL parts as empty text.
    """
    fact = staging.stg_transactions(current_transactions(star.fact.repartition("transaction_id")))
    customers = distinct_rows(star.customers.select("customer_key", "first_name", "last_name"))
    dates = staging.stg_dates(star.dates)
    out = fact
    for dimension, key, columns in [
            (customers, "customer_key", ["first_name", "last_name"]), (star.cards, "card_key", ["card_type"]),
            (star.merchants, "merchant_key", ["merchant_name", "business_category"]), (star.banks, "bank_key", ["bank_name"]),
            (star.schemes, "scheme_key", ["scheme_name"]),
            (dates, "date_key", ["transaction_date", "transaction_day", "transaction_month", "transaction_quarter",
                                 "transaction_year", "is_weekend"])]:
        out = attach(out, dimension, key, columns, spread_by="transaction_id")
    full_name = F.concat_ws("", F.col("first_name"), F.lit(" "), F.col("last_name"))
    return out.select(
        "transaction_id", "transaction_amount", "interchange_fee", "scheme_fee", "fx_rate", "fraud_loss",
        "is_chargeback", "customer_key", "card_key", "merchant_key", "bank_key", "scheme_key", "date_key",
        "first_name", "last_name", full_name.alias("customer_full_name"), "card_type", "merchant_name",
        "business_category", "bank_name", "scheme_name", "transaction_date", "transaction_day",
        "transaction_month", "transaction_quarter", "transaction_year", "is_weekend",
    )


def agg_merchant_metrics(fct: DataFrame, merchants: DataFrame) -> DataFrame:
    """Stored per-merchant summary of fees, loss, net revenue, count and
    chargeback percentage; merchants without transactions have no row."""
    per_key = (fct.where(F.col("merchant_key").isNotNull())
               .groupBy("merchant_key")
               .agg(F.sum("interchange_fee").alias("total_interchange_fee"),
                    F.sum("scheme_fee").alias("total_scheme_fee"),
                    F.sum("fraud_loss").alias("total_fraud_loss"),
                    F.sum("net_revenue").alias("net_revenue"),
                    F.count(F.lit(1)).alias("total_transactions_count"),
                    F.count_if(F.col("is_chargeback")).alias("_chargebacks")))
    out = attach(per_key, merchants, "merchant_key", ["merchant_name", "business_category"], how="inner")
    return out.select(
        "merchant_key", "merchant_name", "business_category", "total_interchange_fee", "total_scheme_fee",
        "total_fraud_loss", "net_revenue", "total_transactions_count",
        percent(F.col("_chargebacks"), F.col("total_transactions_count")).alias("chargeback_pct"),
    )


def agg_card_metrics(fct: DataFrame, cards: DataFrame) -> DataFrame:
    """Stored per-card summary of amount, count, loss, fraud count and net revenue."""
    per_key = (fct.where(F.col("card_key").isNotNull())
               .groupBy("card_key")
               .agg(F.sum("transaction_amount").alias("total_transactions_amount"),
                    F.count(F.lit(1)).alias("total_transactions_count"),
                    F.sum("fraud_loss").alias("total_fraud_loss"),
                    F.count_if(F.col("fraud_loss") > 0).alias("count_of_fraudulent_transactions"),
                    F.sum("net_revenue").alias("net_revenue")))
    out = attach(per_key, cards, "card_key", ["card_type"], how="inner")
    return out.select("card_key", "card_type", "total_transactions_amount", "total_transactions_count",
                      "total_fraud_loss", "count_of_fraudulent_transactions", "net_revenue")


def build_marts(star: Star) -> dict[str, DataFrame]:
    """All nine marts as lazy DataFrames, by table name."""
    views = staging.staging_views(star)
    fct = fct_transactions(star.fact)
    merchants = dim_merchant(views["stg_merchants"])
    cards = dim_card(views["stg_cards"])
    return {
        "fct_transactions": fct,
        "dim_customer": dim_customer(views["stg_customers"]),
        "dim_card": cards,
        "dim_merchant": merchants,
        "dim_bank": dim_bank(views["stg_banks"]),
        "dim_scheme": dim_scheme(views["stg_schemes"]),
        "dim_date": dim_date(views["stg_dates"]),
        "agg_merchant_metrics": agg_merchant_metrics(fct, merchants),
        "agg_card_metrics": agg_card_metrics(fct, cards),
    }


def run_fct_transactions_mart(spark: SparkSession, location: str) -> DataFrame:
    return fct_transactions(read_star(spark, location).fact)


def run_dim_merchant_mart(spark: SparkSession, location: str) -> DataFrame:
    return dim_merchant(staging.stg_merchants(read_star(spark, location).merchants))


def run_dim_scheme_mart(spark: SparkSession, location: str) -> DataFrame:
    return dim_scheme(staging.stg_schemes(read_star(spark, location).schemes))


def run_dim_date_mart(spark: SparkSession, location: str) -> DataFrame:
    return dim_date(staging.stg_dates(read_star(spark, location).dates))


def run_dim_card_mart(spark: SparkSession, location: str) -> DataFrame:
    return dim_card(staging.stg_cards(read_star(spark, location).cards))


def run_dim_customer_mart(spark: SparkSession, location: str) -> DataFrame:
    return dim_customer(staging.stg_customers(read_star(spark, location).customers))


def run_dim_bank_mart(spark: SparkSession, location: str) -> DataFrame:
    return dim_bank(staging.stg_banks(read_star(spark, location).banks))


def run_transactions_enriched(spark: SparkSession, location: str) -> DataFrame:
    return transactions_enriched(read_star(spark, location))


def run_agg_merchant_metrics(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Stores the merchant summary in ``database`` and returns the stored table."""
    star = read_star(spark, location)
    return replace_table(agg_merchant_metrics(fct_transactions(star.fact), star.merchants), f"{database or new_database(spark)}.agg_merchant_metrics")


def run_agg_card_metrics(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Stores the card summary in ``database`` and returns the stored table."""
    star = read_star(spark, location)
    return replace_table(agg_card_metrics(fct_transactions(star.fact), star.cards), f"{database or new_database(spark)}.agg_card_metrics")


# --- DuckDB statements stating what each mart holds -------------------------

FCT_TRANSACTIONS_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT transaction_id, transaction_amount, interchange_fee, scheme_fee, fx_rate, fraud_loss, is_chargeback,
       interchange_fee - scheme_fee - fraud_loss AS net_revenue,
       coalesce(fraud_loss > 0, false) AS is_fraud,
       customer_key, card_key, merchant_key, bank_key, scheme_key, date_key
FROM cur
"""

DIM_MERCHANT_SQL = """
SELECT merchant_key, merchant_name,
       coalesce(merchant_name, '') || ' (' || CAST(merchant_key AS VARCHAR) || ')' AS merchant_display_name,
       business_category, city, country, bank_key
FROM dim_merchant
"""

DIM_SCHEME_SQL = """
SELECT scheme_key, scheme_name, region,
       coalesce(scheme_name, '') || ' (' || coalesce(region, '') || ')' AS scheme_display_name
FROM dim_scheme
"""

DIM_DATE_SQL = """
SELECT date_key, "date" AS transaction_date, "day" AS transaction_day, "month" AS transaction_month,
       quarter AS transaction_quarter, "year" AS transaction_year,
       CAST("year" AS VARCHAR) || '-' || lpad(CAST("month" AS VARCHAR), 2, '0') AS transaction_year_month,
       is_weekend
FROM dim_date
"""

DIM_CARD_SQL = """
SELECT card_key, card_type, card_network, currency, card_status, date_issued, expiry_date FROM dim_card
"""

DIM_CUSTOMER_SQL = """
SELECT DISTINCT customer_key, first_name, last_name, email, telephone, city, country, is_blocked, block_reason
FROM dim_customer
"""

DIM_BANK_SQL = "SELECT DISTINCT bank_key, bank_name, country, bank_type FROM dim_bank"

TRANSACTIONS_ENRICHED_SQL = f"""
WITH {CURRENT_FACT_CTE},
cust AS (SELECT DISTINCT customer_key, first_name, last_name FROM dim_customer)
SELECT f.transaction_id, f.transaction_amount, f.interchange_fee, f.scheme_fee, f.fx_rate, f.fraud_loss,
       f.is_chargeback, f.customer_key, f.card_key, f.merchant_key, f.bank_key, f.scheme_key, f.date_key,
       c.first_name, c.last_name,
       coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_full_name,
       k.card_type, m.merchant_name, m.business_category, b.bank_name, s.scheme_name,
       d."date" AS transaction_date, d."day" AS transaction_day, d."month" AS transaction_month,
       d.quarter AS transaction_quarter, d."year" AS transaction_year, d.is_weekend
FROM cur f
LEFT JOIN cust c ON f.customer_key = c.customer_key
LEFT JOIN dim_card k ON f.card_key = k.card_key
LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key
LEFT JOIN dim_bank b ON f.bank_key = b.bank_key
LEFT JOIN dim_scheme s ON f.scheme_key = s.scheme_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
"""

AGG_MERCHANT_METRICS_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT m.merchant_key, m.merchant_name, m.business_category,
       sum(f.interchange_fee) AS total_interchange_fee, sum(f.scheme_fee) AS total_scheme_fee,
       sum(f.fraud_loss) AS total_fraud_loss,
       sum(f.interchange_fee - f.scheme_fee - f.fraud_loss) AS net_revenue,
       count(*) AS total_transactions_count,
       {percent_sql("count(*) FILTER (WHERE f.is_chargeback)", "count(*)")} AS chargeback_pct
FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
GROUP BY ALL
"""

AGG_CARD_METRICS_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT k.card_key, k.card_type,
       sum(f.transaction_amount) AS total_transactions_amount, count(*) AS total_transactions_count,
       sum(f.fraud_loss) AS total_fraud_loss,
       count(*) FILTER (WHERE f.fraud_loss > 0) AS count_of_fraudulent_transactions,
       sum(f.interchange_fee - f.scheme_fee - f.fraud_loss) AS net_revenue
FROM cur f JOIN dim_card k ON f.card_key = k.card_key
GROUP BY ALL
"""
