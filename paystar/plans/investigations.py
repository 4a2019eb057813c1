"""Leads for fraud investigators: who is connected by fraud, and where card data may have leaked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.operators.components import connected_components
from paystar.operators.current import current_transactions
from paystar.operators.joins import restrict_to, saved_with_size
from paystar.plans.sqlparts import CURRENT_FACT_CTE
from paystar.sources.tables import read_star


def fraud_networks(fact: DataFrame) -> DataFrame:
    """Customers and cards that fraudulent transactions connect, directly or through others.

    One row per member with its network's size and loss.  A network is named by
    its smallest customer key.  ``fact`` is the current fact; rows without a
    customer, a card or a loss connect nobody.

    All customers of a card belong together, so the card's smallest customer
    stands for it: the graph that is searched has customers only and one link
    per customer and card, however many transactions they share.
    """
    pairs, _ = saved_with_size(
        fact.where("fraud_loss > 0 and customer_key is not null and card_key is not null")
        .groupBy("customer_key", "card_key").agg(F.count("*").alias("_rows"), F.sum("fraud_loss").alias("_loss")))
    holders = pairs.groupBy("card_key").agg(F.min("customer_key").alias("b"))
    links = pairs.join(holders, "card_key").select(F.col("customer_key").alias("a"), "b")
    networks, _ = saved_with_size(connected_components(links).toDF("customer_key", "network_id"))
    customers = networks.select(F.lit("customer").alias("member_type"), F.col("customer_key").alias("member_key"), "network_id")
    cards = (holders.withColumnRenamed("b", "customer_key").join(networks, "customer_key")
             .select(F.lit("card").alias("member_type"), F.col("card_key").alias("member_key"), "network_id"))
    members = customers.unionByName(cards)
    sizes = members.groupBy("network_id").agg(F.count_if(F.col("member_type") == "customer").alias("network_customers"),
                                              F.count_if(F.col("member_type") == "card").alias("network_cards"))
    losses = (pairs.join(networks, "customer_key").groupBy("network_id")
              .agg(F.sum("_rows").alias("network_transactions"), F.sum("_loss").cast("decimal(20,2)").alias("network_loss")))
    return members.join(sizes.join(losses, "network_id"), "network_id").select(
        "member_type", "member_key", "network_id", "network_customers", "network_cards", "network_transactions", "network_loss")


def common_point_of_purchase(fact: DataFrame, merchants: DataFrame, dates: DataFrame, window_days: int = 30) -> DataFrame:
    """Merchants by the share of their cards that suffered fraud elsewhere soon after.

    A card is exposed at a merchant if it paid there and had a fraudulent
    transaction at another merchant 1 to ``window_days`` days later.
    Fraudulent transactions themselves are no visits.

    Visits are never paired with frauds.  A card's day needs only the smallest
    and the largest merchant key among the frauds of the days that follow: if
    either differs from the merchant visited, there was a fraud elsewhere.  So
    a card has at most one row per day in the window, however often it is used.
    """
    day = F.unix_date("date").alias("day")
    rows = restrict_to(fact.where("card_key is not null"), merchants.select("merchant_key"), "merchant_key")
    used = rows.join(dates.select("date_key", day), "date_key").groupBy("card_key", "merchant_key", "day").agg(
        F.max(F.coalesce(F.col("fraud_loss") > 0, F.lit(False))).alias("fraud"),
        F.max(~F.coalesce(F.col("fraud_loss") > 0, F.lit(False))).alias("visit"))
    at_fraud = F.when(F.col("fraud"), F.col("merchant_key"))
    days = used.groupBy("card_key", "day").agg(F.min(at_fraud).alias("low"), F.max(at_fraud).alias("high"))
    soon = Window.partitionBy("card_key").orderBy("day").rangeBetween(1, window_days)
    followed = days.select("card_key", "day", F.min("low").over(soon).alias("low"), F.max("high").over(soon).alias("high"))
    elsewhere = (F.col("low") != F.col("merchant_key")) | (F.col("high") != F.col("merchant_key"))
    cards = (used.where("visit").join(followed.where("low is not null"), ["card_key", "day"], "left")
             .groupBy("merchant_key", "card_key").agg(F.max(F.coalesce(elsewhere, F.lit(False))).alias("exposed")))
    shares = cards.groupBy("merchant_key").agg(F.count("*").alias("cards"), F.count_if("exposed").alias("exposed_cards"))
    return shares.join(merchants.select("merchant_key", "merchant_name"), "merchant_key").select(
        "merchant_key", "merchant_name", "cards", "exposed_cards", (F.col("exposed_cards") / F.col("cards")).alias("exposed_share"))


def run_fraud_networks(spark: SparkSession, location: str) -> DataFrame:
    return fraud_networks(current_transactions(read_star(spark, location).fact))


def run_common_point_of_purchase(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return common_point_of_purchase(current_transactions(star.fact), star.merchants, star.dates)


# --- DuckDB statements stating what each report returns ------------------------

FRAUD_NETWORKS_SQL = f"""
WITH RECURSIVE {CURRENT_FACT_CTE},
rows AS (SELECT customer_key AS c, card_key AS k, fraud_loss FROM cur
         WHERE fraud_loss > 0 AND customer_key IS NOT NULL AND card_key IS NOT NULL),
links AS (SELECT DISTINCT a.c AS c, b.c AS other FROM rows a JOIN rows b ON a.k = b.k),
reached AS (SELECT c, c AS other FROM rows
            UNION SELECT r.c, l.other FROM reached r JOIN links l ON r.other = l.c),
named AS (SELECT c, min(other) AS network FROM reached GROUP BY c),
totals AS (SELECT network, count(DISTINCT rows.c) AS customers, count(DISTINCT k) AS cards, count(*) AS transactions,
                  sum(fraud_loss) AS loss
           FROM rows JOIN named ON rows.c = named.c GROUP BY network),
members AS (SELECT 'customer' AS member_type, c AS member_key, network FROM named
            UNION SELECT 'card', k, network FROM rows JOIN named ON rows.c = named.c)
SELECT member_type, member_key, m.network AS network_id, customers AS network_customers, cards AS network_cards,
       transactions AS network_transactions, loss AS network_loss
FROM members m JOIN totals t ON m.network = t.network
"""

COMMON_POINT_OF_PURCHASE_SQL = f"""
WITH {CURRENT_FACT_CTE},
rows AS (SELECT f.card_key, f.merchant_key, m.merchant_name, d."date" AS day, coalesce(f.fraud_loss > 0, false) AS fraud
         FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key JOIN dim_date d ON f.date_key = d.date_key
         WHERE f.card_key IS NOT NULL),
exposed AS (SELECT DISTINCT v.merchant_key, v.card_key
            FROM rows v JOIN rows f ON v.card_key = f.card_key AND f.fraud AND NOT v.fraud
             AND f.merchant_key <> v.merchant_key AND f.day - v.day BETWEEN 1 AND 30)
SELECT r.merchant_key, r.merchant_name, count(DISTINCT r.card_key) AS cards, count(DISTINCT e.card_key) AS exposed_cards,
       count(DISTINCT e.card_key) / count(DISTINCT r.card_key) AS exposed_share
FROM rows r LEFT JOIN exposed e ON r.merchant_key = e.merchant_key AND r.card_key = e.card_key
WHERE NOT r.fraud
GROUP BY 1, 2
"""
