"""Management reports that break volume and revenue down: by any attributes, with subtotals, by currency, by cause."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.calendar import month_index
from paystar.functions.money import rate, row_net_revenue
from paystar.operators.current import current_transactions
from paystar.operators.joins import restrict_to
from paystar.operators.summaries import summarize
from paystar.plans.sqlparts import CURRENT_FACT_CTE, rate_sql
from paystar.sources.tables import Star, read_star


def consumer_summary(star: Star) -> DataFrame:
    """Measures by scheme region, bank type and card type: German and French merchants, unblocked customers, 2024."""
    return summarize(
        star, {"schemes": ["region"], "banks": ["bank_type"], "cards": ["card_type"]},
        ["transactions", "net_revenue", "total_interchange", "fraud_transactions", "fraud_rate", "chargeback_rate"],
        slices={"merchants": F.lower("country").isin("germany", "france"), "customers": ~F.col("is_blocked"), "dates": F.col("year") == 2024})


def currency_volume(fact: DataFrame, cards: DataFrame) -> DataFrame:
    """Volume per card currency in pounds, and converted by each transaction's rate (card currency per pound).

    Converted amounts are summed exactly and rounded once, half away from zero.
    """
    per_card = fact.groupBy("card_key").agg(
        F.count("*").alias("_rows"), F.count_if(F.col("fx_rate") != 1).alias("_cross"), F.sum("transaction_amount").alias("_amount"),
        F.sum(F.col("transaction_amount") * F.col("fx_rate")).alias("_converted"))
    return (per_card.join(cards.select("card_key", "currency"), "card_key", "left").groupBy("currency").agg(
        F.sum("_rows").alias("transactions"), F.sum("_cross").alias("cross_currency_transactions"),
        F.sum("_amount").cast("decimal(20,2)").alias("total_amount"),
        F.round(F.sum("_converted"), 2).cast("decimal(24,2)").alias("converted_amount")))


def report_with_subtotals(star: Star) -> DataFrame:
    """Volume, customers, revenue and fraud rate by scheme, business category and year, with every subtotal.

    ``level`` names the attributes that a row is grouped by; the others are
    NULL there, and so are attributes of transactions without a dimension row.

    Customers are counted exactly from bitmaps of 32,768 keys each.  A subtotal
    merges the bitmaps of its parts, so the fact is grouped once instead of once
    per level.
    """
    attributes = {"scheme": "scheme", "business_category": "category", "year": "year"}
    schemes = star.schemes.select("scheme_key", F.concat("scheme_name", F.lit(" ("), "region", F.lit(")")).alias("scheme"))
    rows = (star.fact.join(schemes, "scheme_key", "left").join(star.merchants.select("merchant_key", "business_category"), "merchant_key", "left")
            .join(star.dates.select("date_key", "year"), "date_key", "left"))
    parts = rows.groupBy(*attributes, F.bitmap_bucket_number("customer_key").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("bitmap"), F.count("*").alias("rows"),
        F.sum("transaction_amount").alias("amount"), F.sum(row_net_revenue()).alias("net"), F.count_if(F.col("fraud_loss") > 0).alias("fraud"))
    subsets = [[a for i, a in enumerate(attributes) if kept >> i & 1] for kept in range(8)]
    level = F.concat_ws("+", *(F.when(F.grouping(a) == 0, name) for a, name in attributes.items()))
    merged = parts.groupingSets([[*map(F.col, subset), F.col("bucket")] for subset in subsets], *attributes, "bucket").agg(
        level.alias("level"), F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("customers"),
        *(F.sum(c).alias(c) for c in ["rows", "amount", "net", "fraud"]))
    total = F.sum("rows")
    return merged.groupBy("level", *attributes).agg(
        total.alias("transactions"), F.sum("customers").alias("customers"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.sum("net").cast("decimal(22,2)").alias("net_revenue"), rate(F.sum("fraud"), total).alias("fraud_rate")
    ).withColumn("level", F.when(F.col("level") == "", "total").otherwise(F.col("level")))


def revenue_change_drivers(fact: DataFrame, schemes: DataFrame, dates: DataFrame) -> DataFrame:
    """How much of each month's change in net revenue came from volume, scheme mix, fees and fraud.

    The month's volume is priced at the fee and loss rates that each scheme had
    in the previous month, or all schemes together where it had no volume.  What
    fees and losses differ from that is their effect; the volume effect is the
    previous revenue scaled with the volume, and the mix explains the rest.
    Only transactions with a known loss count.
    """
    kept = restrict_to(fact.where("fraud_loss is not null"), schemes.select("scheme_key"), "scheme_key")
    per_day = kept.groupBy("scheme_key", "date_key").agg(
        F.sum("transaction_amount").alias("a"), F.sum(F.col("interchange_fee") - F.col("scheme_fee")).alias("f"), F.sum("fraud_loss").alias("l"))
    # One row per scheme and month from here on.
    own = (per_day.join(dates.select("date_key", month_index().alias("at")), "date_key").groupBy("scheme_key", "at")
           .agg(*(F.sum(c).cast("decimal(22,2)").alias(c) for c in "afl")))
    whole = own.groupBy("at").agg(*(F.sum(c).cast("decimal(22,2)").alias(c) for c in "afl"))
    before = lambda frame, name: frame.select(
        *(F.col(c) for c in frame.columns if c not in "afl" and c != "at"), (F.col("at") + 1).alias("at"),
        *(F.col(c).alias(f"{name}{c}") for c in "afl"))
    priced = own.join(before(own, "own_"), ["scheme_key", "at"], "left").join(before(whole, "all_"), "at", "left")
    price = lambda name, c: F.try_divide(F.col(f"{name}_{c}").cast("double"), F.col(f"{name}_a").cast("double"))
    at_old_rate = lambda c: F.sum(F.col("a").cast("double") * F.coalesce(price("own", c), price("all", c)))
    months = (whole.join(priced.groupBy("at").agg(at_old_rate("f").alias("ef"), at_old_rate("l").alias("el")), "at")
              .join(before(whole, "all_").where("all_a != 0"), "at", "left"))
    net, old_net = F.col("f") - F.col("l"), F.col("all_f") - F.col("all_l")
    change = net - old_net
    volume = old_net.cast("double") * (F.col("a").cast("double") / F.col("all_a").cast("double") - 1)
    known = F.col("all_a").isNotNull()
    fees, losses = F.when(known, F.col("f").cast("double") - F.col("ef")), F.when(known, F.col("el") - F.col("l").cast("double"))
    return months.select(
        F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
        net.cast("decimal(22,2)").alias("net_revenue"), change.cast("decimal(23,2)").alias("change"), volume.alias("volume_effect"),
        (change.cast("double") - volume - fees - losses).alias("mix_effect"), fees.alias("fee_effect"), losses.alias("fraud_effect"))


def _current_star(spark: SparkSession, location: str) -> Star:
    star = read_star(spark, location)
    return replace(star, fact=current_transactions(star.fact))


def run_consumer_summary(spark: SparkSession, location: str) -> DataFrame:
    return consumer_summary(_current_star(spark, location))


def run_currency_volume(spark: SparkSession, location: str) -> DataFrame:
    star = _current_star(spark, location)
    return currency_volume(star.fact, star.cards)


def run_report_with_subtotals(spark: SparkSession, location: str) -> DataFrame:
    return report_with_subtotals(_current_star(spark, location))


def run_revenue_change_drivers(spark: SparkSession, location: str) -> DataFrame:
    star = _current_star(spark, location)
    return revenue_change_drivers(star.fact, star.schemes, star.dates)


# --- DuckDB statements stating what each report returns ------------------------

CONSUMER_SUMMARY_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT s.region, b.bank_type, c.card_type, count(*) AS transactions,
       sum(f.interchange_fee - f.scheme_fee - f.fraud_loss) AS net_revenue, sum(f.interchange_fee) AS total_interchange,
       nullif(count(*) FILTER (WHERE f.fraud_loss > 0), 0) AS fraud_transactions,
       {rate_sql("count(*) FILTER (WHERE f.fraud_loss > 0)", "count(*)")} AS fraud_rate,
       {rate_sql("count(*) FILTER (WHERE f.is_chargeback)", "count(*)")} AS chargeback_rate
FROM cur f LEFT JOIN dim_scheme s ON f.scheme_key = s.scheme_key LEFT JOIN dim_bank b ON f.bank_key = b.bank_key
LEFT JOIN dim_card c ON f.card_key = c.card_key
WHERE f.merchant_key IN (SELECT merchant_key FROM dim_merchant WHERE lower(country) IN ('germany', 'france'))
  AND f.customer_key IN (SELECT customer_key FROM dim_customer WHERE NOT is_blocked)
  AND f.date_key IN (SELECT date_key FROM dim_date WHERE "year" = 2024)
GROUP BY 1, 2, 3
"""

CURRENCY_VOLUME_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT currency, count(*) AS transactions, count(*) FILTER (WHERE fx_rate <> 1) AS cross_currency_transactions,
       sum(transaction_amount) AS total_amount,
       CAST(round(CAST(sum(CAST(transaction_amount * fx_rate AS DECIMAL(30,6))) AS DECIMAL(38,6)), 2) AS DECIMAL(24,2)) AS converted_amount
FROM cur LEFT JOIN dim_card ON cur.card_key = dim_card.card_key
GROUP BY currency
"""

REPORT_WITH_SUBTOTALS_SQL = f"""
WITH {CURRENT_FACT_CTE},
rows AS (SELECT f.*, s.scheme_name || ' (' || s.region || ')' AS scheme, m.business_category AS category, d."year" AS y
         FROM cur f LEFT JOIN dim_scheme s ON f.scheme_key = s.scheme_key LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key
         LEFT JOIN dim_date d ON f.date_key = d.date_key)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(scheme) = 0 THEN 'scheme' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                                 CASE WHEN grouping(y) = 0 THEN 'year' END), ''), 'total') AS level,
       scheme, category AS business_category, y AS "year", count(*) AS transactions, count(DISTINCT customer_key) AS customers,
       sum(transaction_amount) AS total_amount, sum(interchange_fee - scheme_fee - fraud_loss) AS net_revenue,
       {rate_sql("count(*) FILTER (WHERE fraud_loss > 0)", "count(*)")} AS fraud_rate
FROM rows GROUP BY CUBE (scheme, category, y)
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {CURRENT_FACT_CTE},
s AS (SELECT f.scheme_key AS k, d."year" * 12 + d."month" - 1 AS t, sum(transaction_amount) AS a, sum(interchange_fee - scheme_fee) AS f,
             sum(fraud_loss) AS l
      FROM cur f JOIN dim_scheme USING (scheme_key) JOIN dim_date d ON f.date_key = d.date_key WHERE fraud_loss IS NOT NULL GROUP BY 1, 2),
m AS (SELECT t, sum(a) AS a, sum(f) AS f, sum(l) AS l FROM s GROUP BY t),
expected AS (SELECT s.t, sum(s.a * CASE WHEN p.a <> 0 THEN p.f / p.a ELSE q.f / q.a END) AS ef,
                    sum(s.a * CASE WHEN p.a <> 0 THEN p.l / p.a ELSE q.l / q.a END) AS el
             FROM s JOIN m q ON q.t = s.t - 1 AND q.a <> 0 LEFT JOIN s p ON p.k = s.k AND p.t = s.t - 1 GROUP BY s.t),
parts AS (SELECT m.t, m.f - m.l AS n, (m.f - m.l) - (q.f - q.l) AS change, (q.f - q.l) * (m.a / q.a - 1) AS volume, m.f - ef AS fee, el - m.l AS fraud
          FROM m LEFT JOIN expected e ON e.t = m.t LEFT JOIN m q ON q.t = m.t - 1 AND q.a <> 0)
SELECT CAST(t // 12 AS INTEGER) AS "year", CAST(t % 12 + 1 AS INTEGER) AS "month", n AS net_revenue, change, volume AS volume_effect,
       change - volume - fee - fraud AS mix_effect, fee AS fee_effect, fraud AS fraud_effect
FROM parts
"""
