"""The analyst's standing questions: merchant profitability, monthly trends,
fraud by scheme, chargebacks by category, month-over-month revenue and the
interchange leaders.

All of them count current transactions whose key finds its dimension row
(inner-join semantics).  Totals are taken per key before the dimension join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.calendar import month_index
from paystar.functions.money import percent, percent_of_money, rounded_quotient
from paystar.operators.current import current_transactions
from paystar.operators.joins import attach
from paystar.plans.sqlparts import CURRENT_FACT_CTE, percent_of_money_sql, percent_sql
from paystar.sources.tables import read_star

def money_sums() -> list[F.Column]:
    """Sums of the three money columns that make up net revenue."""
    return [
        F.sum("interchange_fee").alias("interchange_fee"),
        F.sum("scheme_fee").alias("scheme_fee"),
        F.sum("fraud_loss").alias("fraud_loss"),
    ]


def _difference_of_sums() -> F.Column:
    """Net revenue as a difference of sums: a NULL loss simply adds nothing."""
    return F.col("interchange_fee") - F.col("scheme_fee") - F.coalesce("fraud_loss", F.lit(0).cast("decimal(10,2)"))


def net_revenue_per_merchant(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fees, loss, net revenue and count per merchant, highest net revenue first."""
    per_key = (fact.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key")
               .agg(*money_sums(), F.count(F.lit(1)).alias("count_of_transactions")))
    out = attach(per_key, merchants, "merchant_key", ["merchant_name", "business_category"], how="inner")
    return (out.select("merchant_key", "merchant_name", "business_category", "interchange_fee", "scheme_fee",
                       "fraud_loss", _difference_of_sums().alias("net_revenue"), "count_of_transactions")
            .orderBy(F.desc_nulls_last("net_revenue"), "merchant_key"))


def loss_making_merchants(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants whose fees do not cover their fraud losses, worst first."""
    return (net_revenue_per_merchant(fact, merchants)
            .where(F.col("net_revenue") < 0)
            .select("merchant_key", "merchant_name", "business_category", "net_revenue", "count_of_transactions")
            .orderBy("net_revenue", "merchant_key"))


def _monthly_sums(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per calendar year and month with rows: count, amount and fee sums.

    The fact is first reduced to one row per day key, so the calendar join
    sees at most a few thousand rows whatever the fact's size.
    """
    per_day = (fact.where(F.col("date_key").isNotNull()).groupBy("date_key")
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum("transaction_amount").alias("_amount"),
                    *money_sums()))
    per_day = attach(per_day, dates, "date_key", ["year", "month"], how="inner")
    return (per_day.groupBy("year", "month")
            .agg(F.sum("_rows").alias("rows"),
                 F.sum("_amount").cast("decimal(20,2)").alias("amount"),
                 F.sum("interchange_fee").cast("decimal(20,2)").alias("interchange_fee"),
                 F.sum("scheme_fee").cast("decimal(20,2)").alias("scheme_fee"),
                 F.sum("fraud_loss").cast("decimal(20,2)").alias("fraud_loss")))


def monthly_trends(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly count, fee totals, loss, net revenue and average amount, newest first."""
    m = _monthly_sums(fact, dates)
    average_cents = rounded_quotient((m["amount"] * 100).cast("decimal(38,0)"), m["rows"])
    average = (average_cents / F.lit(100)).cast("decimal(12,2)")
    return (m.select("year", "month", F.col("rows").alias("total_transaction_count"),
                     F.col("interchange_fee").alias("total_interchange_fee"),
                     F.col("scheme_fee").alias("total_scheme_fee"),
                     F.col("fraud_loss").alias("total_fraud_loss"),
                     _difference_of_sums().alias("net_revenue"),
                     average.alias("average_transaction_amount"))
            .orderBy(F.desc("year"), F.desc("month")))


def fraud_rate_by_scheme(fact: DataFrame, schemes: DataFrame) -> DataFrame:
    """Count, fraud count and fraud percentage per scheme name, lowest rate first.

    Schemes sharing a name in two regions form one row.
    """
    per_key = (fact.where(F.col("scheme_key").isNotNull()).groupBy("scheme_key")
               .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("fraud_loss") > 0).alias("_fraud")))
    per_key = attach(per_key, schemes, "scheme_key", ["scheme_name"], how="inner")
    per_name = (per_key.groupBy("scheme_name")
                .agg(F.sum("_rows").alias("total_transactions"),
                     F.sum("_fraud").alias("total_fraudulent_transactions")))
    return (per_name.withColumn("fraud_rate_pct",
                                percent(F.col("total_fraudulent_transactions"), F.col("total_transactions")))
            .orderBy("fraud_rate_pct", "scheme_name"))


def chargeback_by_category(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Chargeback percentage of the transaction count per business category."""
    per_key = (fact.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key")
               .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("is_chargeback")).alias("_cb")))
    per_key = attach(per_key, merchants, "merchant_key", ["business_category"], how="inner")
    per_cat = per_key.groupBy("business_category").agg(F.sum("_rows").alias("_rows"), F.sum("_cb").alias("_cb"))
    return per_cat.select("business_category", percent(F.col("_cb"), F.col("_rows")).alias("chargeback_pct"))


def monthly_net_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per year and month with rows: difference-of-sums net revenue."""
    return _monthly_sums(fact, dates).select("year", "month", _difference_of_sums().alias("net_revenue"))


def period_over_period_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each month with data beside the nearest earlier month with data.

    The window runs over one row per month, a set bounded by the calendar,
    so a single window partition is safe at any fact size.
    """
    monthly = monthly_net_revenue(fact, dates)
    previous = F.lag("net_revenue").over(Window.orderBy(month_index()))
    with_prev = monthly.withColumn("prev_month_revenue", previous)
    change = F.col("net_revenue") - F.col("prev_month_revenue")
    return with_prev.select(
        "year", "month", "net_revenue", "prev_month_revenue", change.alias("mom_change"),
        percent_of_money(change, F.col("prev_month_revenue"), "decimal(24,2)").alias("mom_change_pct"),
    )


def revenue_stability(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """One row: months, negative months, smallest and largest month, and the
    largest move between neighbouring months with data."""
    pop = period_over_period_revenue(fact, dates)
    return pop.agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("net_revenue") < 0).alias("negative_months"),
        F.min("net_revenue").alias("min_monthly_net"),
        F.max("net_revenue").alias("max_monthly_net"),
        F.max(F.abs(F.col("mom_change"))).alias("largest_swing"),
    )


def top_merchants_by_interchange(fact: DataFrame, merchants: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants earning the most interchange; equal totals are
    broken by the smaller merchant key.  A distributed top-k: each partition
    keeps its best ``n`` before the final merge."""
    per_key = (fact.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key")
               .agg(F.sum("interchange_fee").alias("interchange_revenue")))
    out = attach(per_key, merchants, "merchant_key", ["merchant_name", "business_category"], how="inner")
    top = out.orderBy(F.desc_nulls_last("interchange_revenue"), "merchant_key").limit(n)
    return top.select("merchant_name", "business_category", "interchange_revenue")


def run_net_revenue_per_merchant(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return net_revenue_per_merchant(current_transactions(star.fact), star.merchants)


def run_loss_making_merchants(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return loss_making_merchants(current_transactions(star.fact), star.merchants)


def run_monthly_trends(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return monthly_trends(current_transactions(star.fact), star.dates)


def run_fraud_rate_by_scheme(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return fraud_rate_by_scheme(current_transactions(star.fact), star.schemes)


def run_chargeback_by_category(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return chargeback_by_category(current_transactions(star.fact), star.merchants)


def run_period_over_period_revenue(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return period_over_period_revenue(current_transactions(star.fact), star.dates)


def run_revenue_stability(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return revenue_stability(current_transactions(star.fact), star.dates)


def run_top_merchants_by_interchange(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return top_merchants_by_interchange(current_transactions(star.fact), star.merchants)


# --- DuckDB statements stating what each query returns ----------------------

NET_REVENUE_PER_MERCHANT_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT m.merchant_key, m.merchant_name, m.business_category,
       sum(f.interchange_fee) AS interchange_fee, sum(f.scheme_fee) AS scheme_fee, sum(f.fraud_loss) AS fraud_loss,
       sum(f.interchange_fee) - sum(f.scheme_fee) - coalesce(sum(f.fraud_loss), 0) AS net_revenue,
       count(*) AS count_of_transactions
FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
GROUP BY ALL
ORDER BY net_revenue DESC
"""

LOSS_MAKING_MERCHANTS_SQL = f"""
WITH {CURRENT_FACT_CTE},
per AS (
  SELECT m.merchant_key, m.merchant_name, m.business_category,
         sum(f.interchange_fee) - sum(f.scheme_fee) - coalesce(sum(f.fraud_loss), 0) AS net_revenue,
         count(*) AS count_of_transactions
  FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  GROUP BY ALL)
SELECT * FROM per WHERE net_revenue < 0 ORDER BY net_revenue
"""

MONTHLY_TRENDS_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT d."year", d."month", count(*) AS total_transaction_count,
       sum(f.interchange_fee) AS total_interchange_fee, sum(f.scheme_fee) AS total_scheme_fee,
       sum(f.fraud_loss) AS total_fraud_loss,
       sum(f.interchange_fee) - sum(f.scheme_fee) - coalesce(sum(f.fraud_loss), 0) AS net_revenue,
       CAST(CAST((sign(sum(f.transaction_amount)) * ((abs(CAST(sum(f.transaction_amount) * 100 AS HUGEINT)) * 2
            + count(*)) // (2 * count(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS average_transaction_amount
FROM cur f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY ALL
ORDER BY d."year" DESC, d."month" DESC
"""

FRAUD_RATE_BY_SCHEME_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT s.scheme_name, count(*) AS total_transactions,
       count(*) FILTER (WHERE f.fraud_loss > 0) AS total_fraudulent_transactions,
       {percent_sql("count(*) FILTER (WHERE f.fraud_loss > 0)", "count(*)")} AS fraud_rate_pct
FROM cur f JOIN dim_scheme s ON f.scheme_key = s.scheme_key
GROUP BY ALL
ORDER BY fraud_rate_pct
"""

CHARGEBACK_BY_CATEGORY_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT m.business_category,
       {percent_sql("count(*) FILTER (WHERE f.is_chargeback)", "count(*)")} AS chargeback_pct
FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
GROUP BY ALL
"""

_MONTHLY_NET_CTE = f"""
WITH {CURRENT_FACT_CTE},
monthly AS (
  SELECT d."year", d."month", sum(f.interchange_fee) - sum(f.scheme_fee) - coalesce(sum(f.fraud_loss), 0) AS net_revenue
  FROM cur f JOIN dim_date d ON f.date_key = d.date_key GROUP BY ALL),
prev AS (
  SELECT *, lag(net_revenue) OVER (ORDER BY "year", "month") AS prev_month_revenue FROM monthly)
"""

PERIOD_OVER_PERIOD_REVENUE_SQL = _MONTHLY_NET_CTE + f"""
SELECT "year", "month", net_revenue, prev_month_revenue, net_revenue - prev_month_revenue AS mom_change,
       {percent_of_money_sql("net_revenue - prev_month_revenue", "prev_month_revenue", "DECIMAL(24,2)")}
         AS mom_change_pct
FROM prev
"""

REVENUE_STABILITY_SQL = _MONTHLY_NET_CTE + """
SELECT count(*) AS months, count(*) FILTER (WHERE net_revenue < 0) AS negative_months,
       min(net_revenue) AS min_monthly_net, max(net_revenue) AS max_monthly_net,
       max(abs(net_revenue - prev_month_revenue)) AS largest_swing
FROM prev
"""

TOP_MERCHANTS_BY_INTERCHANGE_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT m.merchant_name, m.business_category, sum(f.interchange_fee) AS interchange_revenue
FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
GROUP BY m.merchant_key, m.merchant_name, m.business_category
ORDER BY interchange_revenue DESC, m.merchant_key
LIMIT 10
"""
