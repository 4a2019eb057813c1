"""Time-intelligence reports against SQL statements, plus calendar edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paystar.plans import time_intelligence as ti
from tests.conftest import assert_matches_sql, data_dir

CASES = {
    "previous_month_revenue": (ti.run_previous_month_revenue, ti.PREVIOUS_MONTH_REVENUE_SQL),
    "mom_revenue_change": (ti.run_mom_revenue_change, ti.MOM_REVENUE_CHANGE_SQL),
    "prior_year_revenue": (ti.run_prior_year_revenue, ti.PRIOR_YEAR_REVENUE_SQL),
    "yoy_revenue_change": (ti.run_yoy_revenue_change, ti.YOY_REVENUE_CHANGE_SQL),
    "daily_prior_year_revenue": (ti.run_daily_prior_year_revenue, ti.DAILY_PRIOR_YEAR_REVENUE_SQL),
    "mtd_revenue_daily": (ti.run_mtd_revenue_daily, ti.MTD_REVENUE_DAILY_SQL),
    "qtd_revenue_daily": (ti.run_qtd_revenue_daily, ti.QTD_REVENUE_DAILY_SQL),
    "monthly_qtd_revenue": (ti.run_monthly_qtd_revenue, ti.MONTHLY_QTD_REVENUE_SQL),
    "quarterly_previous_month_revenue": (ti.run_quarterly_previous_month_revenue,
                                         ti.QUARTERLY_PREVIOUS_MONTH_REVENUE_SQL),
    "merchant_monthly_mom": (ti.run_merchant_monthly_mom, ti.MERCHANT_MONTHLY_MOM_SQL),
    "category_quarterly_yoy": (ti.run_category_quarterly_yoy, ti.CATEGORY_QUARTERLY_YOY_SQL),
    "role_monthly_time_intelligence": (ti.run_role_monthly_time_intelligence,
                                       ti.ROLE_MONTHLY_TIME_INTELLIGENCE_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, size):
    run, sql = CASES[name]
    location = data_dir(size)
    assert_matches_sql(run(spark, location), location, sql)


def _star_with_days(spark, rows):
    """A tiny star: calendar 2023-01-01..2024-12-31 and hand-made transactions
    (id, date, interchange, scheme fee, fraud loss), merchant 1 only."""
    from paystar.schemas import DIM_DATE, FACT_TRANSACTIONS
    start = dt.date(2023, 1, 1)
    days = []
    for i in range(731):
        d = start + dt.timedelta(days=i)
        days.append((i + 1, d, d.day, d.month, (d.month - 1) // 3 + 1, d.year, d.weekday() >= 5))
    dates = spark.createDataFrame(days, DIM_DATE)
    keys = {d[1]: d[0] for d in days}
    loaded = dt.datetime(2025, 1, 1)
    fact = spark.createDataFrame(
        [(i, 1, 1, 1, 1, 1, keys[d], Decimal("100.00"), Decimal(str(ic)), Decimal(str(sf)),
          Decimal("1.0000"), None if fl is None else Decimal(str(fl)), False, loaded)
         for i, d, ic, sf, fl in rows], FACT_TRANSACTIONS)
    return fact, dates


def test_empty_month_is_not_skipped(spark):
    fact, dates = _star_with_days(spark, [
        (1, dt.date(2023, 2, 10), "40.00", "4.00", "0.00"),
        (2, dt.date(2023, 4, 10), "10.00", "1.00", "0.00"),
    ])
    rows = {(r.year, r.month): r for r in ti.previous_month_revenue(fact, dates).collect()}
    assert rows[(2023, 3)].net_revenue is None
    assert rows[(2023, 3)].prev_month_revenue == Decimal("36.00")
    assert rows[(2023, 4)].prev_month_revenue is None
    change = {(r.year, r.month): r.mom_change for r in ti.mom_revenue_change(fact, dates).collect()}
    assert change[(2023, 3)] == -1.0
    assert change[(2023, 4)] is None


def test_leap_day_looks_back_to_28_february(spark):
    fact, dates = _star_with_days(spark, [
        (1, dt.date(2023, 2, 28), "40.00", "4.00", "0.00"),
        (2, dt.date(2024, 2, 29), "10.00", "1.00", "5.00"),
    ])
    rows = {r.date: r for r in ti.daily_prior_year_revenue(fact, dates).collect()}
    leap = rows[dt.date(2024, 2, 29)]
    assert leap.py_revenue == Decimal("36.00")
    assert leap.yoy_change == pytest.approx((4 - 36) / 36)


def test_to_date_totals_restart_and_end_on_period_total(spark):
    fact, dates = _star_with_days(spark, [
        (1, dt.date(2023, 1, 15), "20.00", "3.00", "0.00"),
        (2, dt.date(2023, 1, 31), "18.00", "3.00", "0.00"),
        (3, dt.date(2023, 2, 28), "42.00", "6.00", None),
        (4, dt.date(2023, 3, 2), "42.00", "6.00", "0.00"),
    ])
    mtd = {r.date: r.mtd_revenue for r in ti.mtd_revenue_daily(fact, dates).collect()}
    assert mtd[dt.date(2023, 1, 14)] is None
    assert mtd[dt.date(2023, 1, 20)] == Decimal("17.00")
    assert mtd[dt.date(2023, 1, 31)] == Decimal("32.00")
    assert mtd[dt.date(2023, 2, 28)] is None
    qtd = {r.date: r.qtd_revenue for r in ti.qtd_revenue_daily(fact, dates).collect()}
    assert qtd[dt.date(2023, 3, 31)] == Decimal("68.00")
    assert qtd[dt.date(2023, 4, 1)] is None


def test_null_group_keeps_its_revenue_and_earlier_periods(spark):
    from paystar.operators.periods import _matched, shifted
    grid = spark.createDataFrame([(None, 1), (None, 2), ("Fuel", 1)], "category string, period_index int")
    totals = spark.createDataFrame([(None, 1, 5), (None, 2, 7)], "category string, period_index int, net_revenue int")
    full = _matched(grid, totals, ["category"], "net_revenue")
    rows = shifted(full, ["category"], 1, "net_revenue", "earlier").orderBy("category", "period_index").collect()
    assert [tuple(r) for r in rows] == [(None, 1, 5, None), (None, 2, 7, 5), ("Fuel", 1, None, None)]
