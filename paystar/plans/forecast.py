"""Forecasts of merchants' monthly net revenue, with those of the last known quarter to judge them by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.calendar import month_index
from paystar.functions.money import row_net_revenue
from paystar.operators.current import current_transactions
from paystar.operators.joins import restrict_to
from paystar.sources.tables import read_star

MONTHS = 3


def forecast_after(monthly: DataFrame, merchants: DataFrame, last: Column) -> DataFrame:
    """Forecasts (merchant_key, at, forecast) of the ``MONTHS`` months after month ``last``.

    ``monthly`` has merchant_key, at (month) and net; only months up to
    ``last`` are used.  A merchant is expected to keep its share of all revenue.
    Revenue of all merchants is expected to repeat the same month a year
    earlier, grown as the past year grew on the year before it, or the average
    month where that one is unknown.  Single merchants have too few
    transactions to show a season of their own.
    """
    past = monthly.where(F.col("at") <= last)
    whole = past.groupBy("at").agg(F.sum("net").cast("double").alias("net"))
    year_later = whole.select((F.col("at") + 12).alias("at"), F.col("net").alias("before"))
    growth = whole.where(F.col("at") > last - 12).join(year_later, "at").agg(F.try_divide(F.sum("net"), F.sum("before"))).scalar()
    total, average = whole.agg(F.sum("net")).scalar(), whole.agg(F.avg("net")).scalar()
    own = past.groupBy("merchant_key").agg(F.sum("net").cast("double").alias("own"))
    share = F.coalesce(F.try_divide("own", total), F.lit(0.0))
    expected = F.coalesce(F.col("before") * F.coalesce(growth, F.lit(1.0)), average, F.lit(0.0))
    return (merchants.join(own, "merchant_key", "left").withColumn("at", F.explode(F.sequence(last + 1, last + MONTHS)))
            .join(year_later, "at", "left").select("merchant_key", "at", (share * expected).alias("forecast")))


def merchant_revenue_forecast(fact: DataFrame, merchants: DataFrame, dates: DataFrame) -> DataFrame:
    """Per merchant the last three months of the calendar with forecast and actual revenue, and the next three with a forecast.

    Forecasts of the past months use nothing from these months, so they show how
    far the others can be trusted.  ``fact`` is the current fact.
    """
    rows = restrict_to(fact, merchants.select("merchant_key"), "merchant_key")
    per_day = rows.groupBy("merchant_key", "date_key").agg(F.sum(row_net_revenue()).alias("net"))
    monthly = per_day.join(dates.select("date_key", month_index().alias("at")), "date_key").groupBy("merchant_key", "at").agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(22,2)").alias("net"))
    known = monthly.select("merchant_key").distinct()
    last = dates.agg(F.max(month_index())).scalar()
    forecasts = forecast_after(monthly, known, last - MONTHS).unionByName(forecast_after(monthly, known, last))
    actual = F.when(F.col("at") <= last, F.coalesce("net", F.lit(0))).cast("decimal(22,2)")
    month = F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1)
    return forecasts.join(monthly, ["merchant_key", "at"], "left").select("merchant_key", month.alias("month"), actual.alias("actual"), "forecast")


def run_merchant_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return merchant_revenue_forecast(current_transactions(star.fact), star.merchants, star.dates)
