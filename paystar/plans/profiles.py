"""Profiles of the parties behind the transactions: what each customer spends
and earns the business, and which merchants draw the most chargebacks.

Both read the current fact.  Totals are taken per key before any join with
a dimension that grows with the business, so a customer or merchant holding a
large share of the rows is collapsed by the map-side partial aggregation and
the join sees one row per key.  The calendar day is attached to each row
first: the calendar is small enough for the planner to broadcast, so that join
runs inside the scan's tasks without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.money import is_fraud, percent, row_net_revenue
from paystar.operators.current import current_transactions
from paystar.operators.joins import attach, distinct_rows
from paystar.operators.keys import dense_keys
from paystar.plans.sqlparts import CURRENT_FACT_CTE, percent_sql
from paystar.sources.tables import read_star

MONEY = "decimal(22,2)"


def customer_spend_profile(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Per customer of the fact: transaction count, amount, fees, fraud loss,
    net revenue, fraudulent count and the first and last transaction day.

    A NULL loss adds nothing to loss or net revenue (both NULL when every loss
    is NULL); days come from the calendar, so a row whose date key has no
    calendar day counts everywhere but in the first and last day.  The block
    flag comes from the customer dimension and is NULL for an unknown key.
    """
    rows = attach(fact.where(F.col("customer_key").isNotNull()), dates, "date_key", ["date"])
    per_customer = rows.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").cast(MONEY).alias("total_amount"),
        F.sum("interchange_fee").cast(MONEY).alias("interchange_fee"),
        F.sum("scheme_fee").cast(MONEY).alias("scheme_fee"),
        F.sum("fraud_loss").cast(MONEY).alias("fraud_loss"),
        F.sum(row_net_revenue()).cast(MONEY).alias("net_revenue"),
        F.count_if(is_fraud()).alias("fraudulent_transactions"),
        F.min("date").alias("first_transaction_date"),
        F.max("date").alias("last_transaction_date"))
    blocked = distinct_rows(customers.select("customer_key", "is_blocked"))
    out = attach(per_customer, blocked, "customer_key", ["is_blocked"])
    return out.select("customer_key", "is_blocked", "transaction_count", "total_amount", "interchange_fee",
                      "scheme_fee", "fraud_loss", "net_revenue", "fraudulent_transactions",
                      "first_transaction_date", "last_transaction_date")


def merchant_chargeback_ranking(fact: DataFrame, merchants: DataFrame, min_transactions: int = 50) -> DataFrame:
    """All merchants with a current transaction and their chargeback percentage;
    those with at least ``min_transactions`` are ranked by it, highest first
    (dense rank: equal percentages share a rank).  The others follow without a
    rank, ``meets_minimum`` being false.

    The threshold keeps a merchant with three transactions and one chargeback
    from topping a list meant to find merchants with a dispute problem.  The
    rank is numbered over the distinct percentages (at most 10,001 values) by
    the range-split dense numbering, so no window gathers all merchants in one
    task.
    """
    per_key = (fact.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key")
               .agg(F.count(F.lit(1)).alias("transaction_count"),
                    F.count_if(F.col("is_chargeback")).alias("chargeback_count")))
    per_key = attach(per_key, merchants, "merchant_key", ["merchant_name", "business_category"], how="inner")
    rated = (per_key.withColumn("meets_minimum", F.col("transaction_count") >= min_transactions)
             .withColumn("chargeback_rate_pct", percent(F.col("chargeback_count"), F.col("transaction_count")))
             .withColumn("_order", F.when(F.col("meets_minimum"), -F.col("chargeback_rate_pct"))))
    ranks = dense_keys(rated.where("meets_minimum"), "_order", "chargeback_rank")
    return (rated.join(ranks, "_order", "left")
            .select("merchant_key", "merchant_name", "business_category", "transaction_count", "chargeback_count",
                    "chargeback_rate_pct", "chargeback_rank", "meets_minimum")
            .orderBy(F.asc_nulls_last("chargeback_rank"), "merchant_key"))


# --- jobs ----------------------------------------------------------------------


def run_customer_spend_profile(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return customer_spend_profile(current_transactions(star.fact), star.customers, star.dates)


def run_merchant_chargeback_ranking(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return merchant_chargeback_ranking(current_transactions(star.fact), star.merchants)


# --- DuckDB statements stating what each job returns -------------------------------

CUSTOMER_SPEND_PROFILE_SQL = f"""
WITH {CURRENT_FACT_CTE},
cust AS (SELECT DISTINCT customer_key, is_blocked FROM dim_customer)
SELECT f.customer_key, c.is_blocked, count(*) AS transaction_count,
       sum(f.transaction_amount) AS total_amount, sum(f.interchange_fee) AS interchange_fee,
       sum(f.scheme_fee) AS scheme_fee, sum(f.fraud_loss) AS fraud_loss,
       sum(f.interchange_fee - f.scheme_fee - f.fraud_loss) AS net_revenue,
       count(*) FILTER (WHERE f.fraud_loss > 0) AS fraudulent_transactions,
       min(d.date) AS first_transaction_date, max(d.date) AS last_transaction_date
FROM cur f
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN cust c ON f.customer_key = c.customer_key
WHERE f.customer_key IS NOT NULL
GROUP BY f.customer_key, c.is_blocked
"""

MERCHANT_CHARGEBACK_RANKING_SQL = f"""
WITH {CURRENT_FACT_CTE},
per AS (
  SELECT f.merchant_key, m.merchant_name, m.business_category, count(*) AS transaction_count,
         count(*) FILTER (WHERE f.is_chargeback) AS chargeback_count
  FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  GROUP BY ALL),
rated AS (
  SELECT *, {percent_sql("chargeback_count", "transaction_count")} AS chargeback_rate_pct FROM per)
SELECT *, CASE WHEN transaction_count >= 50 THEN dense_rank() OVER (
         PARTITION BY transaction_count >= 50 ORDER BY chargeback_rate_pct DESC) END AS chargeback_rank,
       transaction_count >= 50 AS meets_minimum
FROM rated
ORDER BY chargeback_rank NULLS LAST, merchant_key
"""
