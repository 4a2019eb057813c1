"""Approximate aggregates that stay cheap on the hottest keys.

Sketches are built map-side per task and merged after the shuffle, so a
merchant holding a large share of the rows costs one small sketch per task
instead of shipping its rows to one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.current import current_transactions
from paystar.operators.joins import attach, matched
from paystar.sources.tables import read_star


def approx_distinct_cards_per_merchant_month(fact: DataFrame, merchants: DataFrame, dates: DataFrame,
                                             lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct cards per merchant and month.

    HyperLogLog sketches (Apache DataSketches) with 2^12 buckets: a relative
    standard error near 1.6%.  Small groups stay in the sketch's coupon mode,
    where the estimate equals the distinct count unless two 26-bit hashes
    collide.  NULL card keys are not cards.
    """
    rows = fact.join(dates.select("date_key", "year", "month"), "date_key", "inner")
    counts = (rows.groupBy("merchant_key", "year", "month")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_key", lg_config_k)).alias("approx_cards")))
    return matched(counts, merchants, "merchant_key")


def amount_quantiles_by_category(fact: DataFrame, merchants: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per category.

    KLL sketches (Apache DataSketches) of the amounts in cents are built per
    merchant and merged per category, so transactions never meet the merchant
    table.  With ``k`` 2000, each returned amount is a real amount whose rank is
    within about 0.2% of the exact rank.  The row count is exact.
    """
    cents = (F.col("transaction_amount") * 100).cast("bigint")
    per_merchant = fact.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("transaction_amount").alias("_amounts"),
        F.kll_sketch_agg_bigint(cents, k).alias("_sketch"))
    merged = (attach(per_merchant, merchants, "merchant_key", ["business_category"], how="inner")
              .groupBy("business_category")
              .agg(F.sum("_rows").alias("transactions"), F.sum("_amounts").alias("_amounts"),
                   F.kll_merge_agg_bigint("_sketch", k).alias("_sketch")))

    def quantile(share: float) -> Column:
        value = F.kll_sketch_get_quantile_bigint("_sketch", F.lit(share))
        return F.when(F.col("_amounts") > 0, (value.cast("decimal(20,0)") / 100).cast("decimal(10,2)"))

    return merged.select("business_category", "transactions", quantile(0.5).alias("p50"),
                         quantile(0.9).alias("p90"), quantile(0.99).alias("p99"))


def run_approx_distinct_cards_per_merchant_month(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return approx_distinct_cards_per_merchant_month(current_transactions(star.fact), star.merchants, star.dates)


def run_amount_quantiles_by_category(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return amount_quantiles_by_category(current_transactions(star.fact), star.merchants)
