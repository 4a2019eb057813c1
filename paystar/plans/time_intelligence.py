"""Time-intelligence reports: previous month, prior year, month- and
quarter-to-date, at day, month and quarter grain, overall or per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.money import guarded_change
from paystar.operators.current import current_transactions
from paystar.operators.joins import attach, matched
from paystar.operators.periods import (on_calendar, period_totals, same_day_last_year_values, shifted,
                                       to_date_total)
from paystar.operators.slicing import apply_roles
from paystar.plans.sqlparts import CURRENT_FACT_CTE, guarded_change_sql
from paystar.sources.tables import read_star


def monthly_series(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Every calendar month with its net revenue (NULL when empty)."""
    return on_calendar(period_totals(fact, dates, "month"), dates, "month")


def previous_month_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each calendar month beside the previous calendar month's net revenue."""
    months = shifted(monthly_series(fact, dates), [], 1, "net_revenue", "prev_month_revenue")
    return months.select("year", "month", "net_revenue", "prev_month_revenue")


def mom_revenue_change(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Month-over-month change against the previous calendar month, shown only
    on a positive baseline; an empty month after a positive one gives -1."""
    months = previous_month_revenue(fact, dates)
    return months.select("year", "month",
                         guarded_change(F.col("net_revenue"), F.col("prev_month_revenue")).alias("mom_change"))


def prior_year_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each calendar month beside the same month one year earlier."""
    months = shifted(monthly_series(fact, dates), [], 12, "net_revenue", "py_revenue")
    return months.select("year", "month", "net_revenue", "py_revenue")


def yoy_revenue_change(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Year-over-year change of monthly net revenue on a positive baseline."""
    months = prior_year_revenue(fact, dates)
    return months.select("year", "month",
                         guarded_change(F.col("net_revenue"), F.col("py_revenue")).alias("yoy_change"))


def daily_series(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Every calendar day with its net revenue (NULL when empty)."""
    return on_calendar(period_totals(fact, dates, "day"), dates, "day")


def daily_prior_year_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each day beside the same day a year earlier, with the guarded change."""
    days = same_day_last_year_values(daily_series(fact, dates), [], "net_revenue", "py_revenue")
    return days.select("date", "net_revenue", "py_revenue",
                       guarded_change(F.col("net_revenue"), F.col("py_revenue")).alias("yoy_change"))


def mtd_revenue_daily(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Month-to-date net revenue on every calendar day."""
    days = to_date_total(daily_series(fact, dates), [], ["year", "month"], "date", "net_revenue", "mtd_revenue")
    return days.select("date", "mtd_revenue")


def qtd_revenue_daily(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Quarter-to-date net revenue on every calendar day."""
    days = to_date_total(daily_series(fact, dates), [], ["year", "quarter"], "date", "net_revenue", "qtd_revenue")
    return days.select("date", "qtd_revenue")


def monthly_qtd_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Quarter-to-date at month grain, through each month's last day; the
    month-to-date at month end equals the month's own total."""
    months = to_date_total(monthly_series(fact, dates), [], ["year", "quarter"], "period_index",
                           "net_revenue", "qtd_revenue")
    return months.select("year", "month", "net_revenue", "qtd_revenue", F.col("net_revenue").alias("mtd_revenue"))


def quarterly_previous_month_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each calendar quarter beside the single month before its first month."""
    quarters = on_calendar(period_totals(fact, dates, "quarter"), dates, "quarter")
    months = period_totals(fact, dates, "month").select(
        (F.col("period_index") + 1).alias("_first_month"), F.col("net_revenue").alias("prev_month_revenue"))
    first_month = F.col("year") * 12 + (F.col("quarter") - 1) * 3
    out = quarters.withColumn("_first_month", first_month).join(months, "_first_month", "left")
    return out.select("year", "quarter", "net_revenue", "prev_month_revenue",
                      guarded_change(F.col("net_revenue"), F.col("prev_month_revenue")).alias("mom_change"))


def _pooled(totals: DataFrame, *by: str) -> DataFrame:
    """Period totals of merchants added up, per ``by``."""
    return totals.groupBy(*by, "period_index").agg(F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"))


def merchant_monthly_mom(fact: DataFrame, merchants: DataFrame, dates: DataFrame) -> DataFrame:
    """Previous-calendar-month revenue and guarded change for every merchant
    with data and every calendar month, empty months included."""
    totals = matched(period_totals(fact, dates, "month", by=["merchant_key"]), merchants, "merchant_key")
    grid = on_calendar(totals, dates, "month", groups=totals, by=["merchant_key"])
    out = shifted(grid, ["merchant_key"], 1, "net_revenue", "prev_month_revenue")
    return out.select("merchant_key", "year", "month", "net_revenue", "prev_month_revenue",
                      guarded_change(F.col("net_revenue"), F.col("prev_month_revenue")).alias("mom_change"))


def category_quarterly_yoy(fact: DataFrame, merchants: DataFrame, dates: DataFrame) -> DataFrame:
    """Net revenue per business category and calendar quarter beside the same
    quarter a year earlier, with the guarded change."""
    totals = _pooled(attach(period_totals(fact, dates, "quarter", by=["merchant_key"]), merchants, "merchant_key",
                            ["business_category"], how="inner"), "business_category")
    grid = on_calendar(totals, dates, "quarter", groups=totals, by=["business_category"])
    out = shifted(grid, ["business_category"], 4, "net_revenue", "py_revenue")
    return out.select("business_category", "year", "quarter", "net_revenue", "py_revenue",
                      guarded_change(F.col("net_revenue"), F.col("py_revenue")).alias("yoy_change"))


def role_monthly_time_intelligence(fact: DataFrame, merchants: DataFrame, dates: DataFrame,
                                   role: str = "Bulgaria") -> DataFrame:
    """One role's monthly net revenue with previous-month, prior-year and
    change figures (month-to-date at month end is the month's total)."""
    totals = apply_roles(period_totals(fact, dates, "month", by=["merchant_key"]), merchants, [role])
    months = on_calendar(_pooled(totals), dates, "month")
    months = shifted(months, [], 1, "net_revenue", "prev_month_revenue")
    months = shifted(months, [], 12, "net_revenue", "py_revenue")
    return months.select("year", "month", "net_revenue", "prev_month_revenue", "py_revenue",
                         guarded_change(F.col("net_revenue"), F.col("prev_month_revenue")).alias("mom_change"),
                         guarded_change(F.col("net_revenue"), F.col("py_revenue")).alias("yoy_change"))


def _job(report):
    def run(spark: SparkSession, location: str) -> DataFrame:
        star = read_star(spark, location)
        return report(current_transactions(star.fact), star.dates)
    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = report.__doc__
    return run


run_previous_month_revenue = _job(previous_month_revenue)
run_mom_revenue_change = _job(mom_revenue_change)
run_prior_year_revenue = _job(prior_year_revenue)
run_yoy_revenue_change = _job(yoy_revenue_change)
run_daily_prior_year_revenue = _job(daily_prior_year_revenue)
run_mtd_revenue_daily = _job(mtd_revenue_daily)
run_qtd_revenue_daily = _job(qtd_revenue_daily)
run_monthly_qtd_revenue = _job(monthly_qtd_revenue)
run_quarterly_previous_month_revenue = _job(quarterly_previous_month_revenue)


def run_merchant_monthly_mom(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return merchant_monthly_mom(current_transactions(star.fact), star.merchants, star.dates)


def run_category_quarterly_yoy(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return category_quarterly_yoy(current_transactions(star.fact), star.merchants, star.dates)


def run_role_monthly_time_intelligence(spark: SparkSession, location: str, role: str = "Bulgaria") -> DataFrame:
    star = read_star(spark, location)
    return role_monthly_time_intelligence(current_transactions(star.fact), star.merchants, star.dates, role)


# --- DuckDB statements stating what each report returns ------------------------

_ROW_NET = "(f.interchange_fee - f.scheme_fee - f.fraud_loss)"

_MONTHS = f"""
WITH {CURRENT_FACT_CTE},
cal AS (SELECT DISTINCT "year", "month", "year" * 12 + "month" - 1 AS idx FROM dim_date),
tot AS (SELECT d."year" * 12 + d."month" - 1 AS idx, sum({_ROW_NET}) AS net
        FROM cur f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1),
m AS (SELECT c."year", c."month", c.idx, t.net FROM cal c LEFT JOIN tot t ON c.idx = t.idx)
"""

PREVIOUS_MONTH_REVENUE_SQL = _MONTHS + """
SELECT m."year", m."month", m.net AS net_revenue, p.net AS prev_month_revenue
FROM m LEFT JOIN tot p ON p.idx = m.idx - 1
"""

MOM_REVENUE_CHANGE_SQL = _MONTHS + f"""
SELECT m."year", m."month", {guarded_change_sql("m.net", "p.net")} AS mom_change
FROM m LEFT JOIN tot p ON p.idx = m.idx - 1
"""

PRIOR_YEAR_REVENUE_SQL = _MONTHS + """
SELECT m."year", m."month", m.net AS net_revenue, p.net AS py_revenue
FROM m LEFT JOIN tot p ON p.idx = m.idx - 12
"""

YOY_REVENUE_CHANGE_SQL = _MONTHS + f"""
SELECT m."year", m."month", {guarded_change_sql("m.net", "p.net")} AS yoy_change
FROM m LEFT JOIN tot p ON p.idx = m.idx - 12
"""

_DAYS = f"""
WITH {CURRENT_FACT_CTE},
tot AS (SELECT d."date", sum({_ROW_NET}) AS net FROM cur f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1),
days AS (SELECT c."date", c."year", c."month", c.quarter, t.net FROM dim_date c LEFT JOIN tot t ON c."date" = t."date")
"""

DAILY_PRIOR_YEAR_REVENUE_SQL = _DAYS + f"""
SELECT d."date", d.net AS net_revenue, p.net AS py_revenue, {guarded_change_sql("d.net", "p.net")} AS yoy_change
FROM days d LEFT JOIN tot p ON p."date" = CAST(d."date" - INTERVAL 1 YEAR AS DATE)
"""

MTD_REVENUE_DAILY_SQL = _DAYS + """
SELECT "date", CAST(sum(net) OVER (PARTITION BY "year", "month" ORDER BY "date"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS mtd_revenue
FROM days
"""

QTD_REVENUE_DAILY_SQL = _DAYS + """
SELECT "date", CAST(sum(net) OVER (PARTITION BY "year", quarter ORDER BY "date"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS qtd_revenue
FROM days
"""

MONTHLY_QTD_REVENUE_SQL = f"""
WITH {CURRENT_FACT_CTE},
tot AS (SELECT d."date", sum({_ROW_NET}) AS net FROM cur f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1),
m AS (SELECT c."year", c.quarter, c."month", sum(t.net) AS net
      FROM dim_date c LEFT JOIN tot t ON c."date" = t."date" GROUP BY 1, 2, 3)
SELECT "year", "month", net AS net_revenue,
       sum(net) OVER (PARTITION BY "year", quarter ORDER BY "month") AS qtd_revenue, net AS mtd_revenue
FROM m
"""

QUARTERLY_PREVIOUS_MONTH_REVENUE_SQL = f"""
WITH {CURRENT_FACT_CTE},
rows_ AS (SELECT d."year", d.quarter, d."year" * 12 + d."month" - 1 AS idx, {_ROW_NET} AS net
          FROM cur f JOIN dim_date d ON f.date_key = d.date_key),
q AS (SELECT DISTINCT "year", quarter FROM dim_date),
qt AS (SELECT "year", quarter, sum(net) AS net FROM rows_ GROUP BY 1, 2),
mt AS (SELECT idx, sum(net) AS net FROM rows_ GROUP BY 1)
SELECT q."year", q.quarter, qt.net AS net_revenue, mt.net AS prev_month_revenue,
       {guarded_change_sql("qt.net", "mt.net")} AS mom_change
FROM q LEFT JOIN qt ON q."year" = qt."year" AND q.quarter = qt.quarter
       LEFT JOIN mt ON mt.idx = q."year" * 12 + (q.quarter - 1) * 3 - 1
"""

MERCHANT_MONTHLY_MOM_SQL = f"""
WITH {CURRENT_FACT_CTE},
rows_ AS (SELECT f.merchant_key, d."year" * 12 + d."month" - 1 AS idx, {_ROW_NET} AS net
          FROM cur f JOIN dim_date d ON f.date_key = d.date_key
          JOIN dim_merchant m ON f.merchant_key = m.merchant_key),
tot AS (SELECT merchant_key, idx, sum(net) AS net FROM rows_ GROUP BY 1, 2),
cal AS (SELECT DISTINCT "year", "month", "year" * 12 + "month" - 1 AS idx FROM dim_date),
grid AS (SELECT k.merchant_key, c.* FROM (SELECT DISTINCT merchant_key FROM rows_) k CROSS JOIN cal c)
SELECT g.merchant_key, g."year", g."month", t.net AS net_revenue, p.net AS prev_month_revenue,
       {guarded_change_sql("t.net", "p.net")} AS mom_change
FROM grid g LEFT JOIN tot t ON t.merchant_key = g.merchant_key AND t.idx = g.idx
            LEFT JOIN tot p ON p.merchant_key = g.merchant_key AND p.idx = g.idx - 1
"""

CATEGORY_QUARTERLY_YOY_SQL = f"""
WITH {CURRENT_FACT_CTE},
rows_ AS (SELECT m.business_category, d."year" * 4 + d.quarter - 1 AS idx, {_ROW_NET} AS net
          FROM cur f JOIN dim_date d ON f.date_key = d.date_key
          JOIN dim_merchant m ON f.merchant_key = m.merchant_key),
tot AS (SELECT business_category, idx, sum(net) AS net FROM rows_ GROUP BY 1, 2),
cal AS (SELECT DISTINCT "year", quarter, "year" * 4 + quarter - 1 AS idx FROM dim_date),
grid AS (SELECT k.business_category, c.* FROM (SELECT DISTINCT business_category FROM rows_) k CROSS JOIN cal c)
SELECT g.business_category, g."year", g.quarter, t.net AS net_revenue, p.net AS py_revenue,
       {guarded_change_sql("t.net", "p.net")} AS yoy_change
FROM grid g LEFT JOIN tot t ON t.business_category IS NOT DISTINCT FROM g.business_category AND t.idx = g.idx
            LEFT JOIN tot p ON p.business_category IS NOT DISTINCT FROM g.business_category AND p.idx = g.idx - 4
"""

ROLE_MONTHLY_TIME_INTELLIGENCE_SQL = f"""
WITH {CURRENT_FACT_CTE},
cal AS (SELECT DISTINCT "year", "month", "year" * 12 + "month" - 1 AS idx FROM dim_date),
tot AS (SELECT d."year" * 12 + d."month" - 1 AS idx, sum({_ROW_NET}) AS net
        FROM cur f JOIN dim_date d ON f.date_key = d.date_key
        JOIN dim_merchant m ON f.merchant_key = m.merchant_key
        WHERE lower(m.country) = lower('Bulgaria') GROUP BY 1)
SELECT c."year", c."month", t.net AS net_revenue, p.net AS prev_month_revenue, y.net AS py_revenue,
       {guarded_change_sql("t.net", "p.net")} AS mom_change, {guarded_change_sql("t.net", "y.net")} AS yoy_change
FROM cal c LEFT JOIN tot t ON t.idx = c.idx LEFT JOIN tot p ON p.idx = c.idx - 1 LEFT JOIN tot y ON y.idx = c.idx - 12
"""
