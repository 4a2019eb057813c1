"""Customers followed by the month of their first transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.calendar import month_index, year_month_label
from paystar.functions.money import row_net_revenue
from paystar.operators.current import current_transactions
from paystar.operators.joins import restrict_to
from paystar.plans.sqlparts import CURRENT_FACT_CTE
from paystar.sources.tables import read_star


def customer_retention_cohorts(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Active customers and net revenue of each cohort in every month since it began.

    A cohort is the customers whose first transaction falls in one month.
    Months in which none of them was active appear too.  ``fact`` is the
    current fact; transactions of unknown customers or days don't count.

    The fact is reduced to one row per customer and month first, so a customer
    with very many transactions is no burden and nobody is counted twice.
    """
    months = dates.select("year", "month", month_index().alias("active")).distinct()
    rows = restrict_to(fact, customers.select("customer_key"), "customer_key").join(
        dates.select("date_key", month_index().alias("active")), "date_key")
    per_month = rows.groupBy("customer_key", "active").agg(F.sum(row_net_revenue()).alias("net"))
    cohort = F.min("active").over(Window.partitionBy("customer_key")).alias("cohort")
    activity = per_month.select("active", "net", cohort).groupBy("cohort", "active").agg(
        F.count("*").alias("customers"), F.sum("net").cast("decimal(22,2)").alias("net_revenue"))
    # From here on there is at most one row for two months of the calendar.
    sizes = activity.where("cohort = active").select("cohort", F.col("customers").alias("cohort_customers"))
    every = (sizes.withColumn("active", F.explode(F.sequence("cohort", months.agg(F.max("active")).scalar())))
             .join(months.select("active", year_month_label().alias("activity_month")), "active")
             .join(months.select(F.col("active").alias("cohort"), year_month_label().alias("cohort_month")), "cohort"))
    active = F.coalesce("customers", F.lit(0))
    return every.join(activity, ["cohort", "active"], "left").select(
        "cohort_month", "activity_month", (F.col("active") - F.col("cohort")).cast("int").alias("months_since"), "cohort_customers",
        active.alias("active_customers"), (active / F.col("cohort_customers")).alias("retention"), "net_revenue")


def run_customer_retention_cohorts(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return customer_retention_cohorts(current_transactions(star.fact), star.customers, star.dates)


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {CURRENT_FACT_CTE},
rows AS (SELECT f.customer_key, strftime(d."date", '%Y-%m') AS m, interchange_fee - scheme_fee - fraud_loss AS net
         FROM cur f JOIN dim_date d ON f.date_key = d.date_key
         WHERE f.customer_key IN (SELECT customer_key FROM dim_customer)),
firsts AS (SELECT customer_key, min(m) AS cohort FROM rows GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY 1),
months AS (SELECT DISTINCT strftime("date", '%Y-%m') AS m FROM dim_date),
found AS (SELECT cohort, m, count(DISTINCT customer_key) AS active, sum(net) AS net FROM rows JOIN firsts USING (customer_key) GROUP BY 1, 2)
SELECT s.cohort AS cohort_month, c.m AS activity_month,
       CAST(datediff('month', CAST(s.cohort || '-01' AS DATE), CAST(c.m || '-01' AS DATE)) AS INTEGER) AS months_since,
       size AS cohort_customers, coalesce(active, 0) AS active_customers, coalesce(active, 0) / size AS retention, net AS net_revenue
FROM sizes s JOIN months c ON c.m >= s.cohort LEFT JOIN found f ON f.cohort = s.cohort AND f.m = c.m
"""
