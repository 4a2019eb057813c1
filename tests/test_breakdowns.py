"""Breakdown reports against SQL and small built cases."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from paystar.plans import breakdowns
from tests.conftest import assert_matches_sql, data_dir, duck, rows_of_duck


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (breakdowns.run_consumer_summary, breakdowns.CONSUMER_SUMMARY_SQL),
    (breakdowns.run_currency_volume, breakdowns.CURRENCY_VOLUME_SQL),
    (breakdowns.run_report_with_subtotals, breakdowns.REPORT_WITH_SUBTOTALS_SQL)])
def test_reports_match_sql(spark, size, job, sql):
    assert_matches_sql(job(spark, data_dir(size)), data_dir(size), sql)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_revenue_drivers_match_sql(spark, size):
    # Effects are differences of large sums, so they agree to a fraction of a penny.
    found = [tuple(r) for r in breakdowns.run_revenue_change_drivers(spark, data_dir(size)).orderBy("year", "month").collect()]
    expected = sorted(rows_of_duck(duck(data_dir(size)), breakdowns.REVENUE_CHANGE_DRIVERS_SQL))
    assert len(found) == len(expected) == 24
    for mine, theirs in zip(found, expected):
        assert all(a == b or math.isclose(float(a), float(b), abs_tol=1e-5) for a, b in zip(mine, theirs)), (mine, theirs)


def test_conversion_rounds_once(spark):
    # Made-up amounts whose converted values end in half a cent each: 0.50 * 1.01 = 0.505.
    fact = spark.createDataFrame([(1, Decimal("0.50"), Decimal("1.01"))] * 3 + [(2, Decimal("0.50"), Decimal("1.01")), (None, Decimal(1), Decimal(1))],
                                 "card_key long, transaction_amount decimal(10,2), fx_rate decimal(10,4)")
    cards = spark.createDataFrame([(1, "EUR"), (2, "USD")], "card_key long, currency string")
    found = {r.currency: (r.transactions, r.cross_currency_transactions, r.converted_amount) for r in breakdowns.currency_volume(fact, cards).collect()}
    assert found == {"EUR": (3, 3, Decimal("1.52")), "USD": (1, 1, Decimal("0.51")), None: (1, 0, Decimal("1.00"))}
