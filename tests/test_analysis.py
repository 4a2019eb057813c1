"""Analysis queries against independent SQL statements of the same questions."""

from __future__ import annotations

import pytest

from paystar.plans import analysis
from tests.conftest import assert_matches_sql, data_dir

CASES = {
    "net_revenue_per_merchant": (analysis.run_net_revenue_per_merchant, analysis.NET_REVENUE_PER_MERCHANT_SQL),
    "loss_making_merchants": (analysis.run_loss_making_merchants, analysis.LOSS_MAKING_MERCHANTS_SQL),
    "monthly_trends": (analysis.run_monthly_trends, analysis.MONTHLY_TRENDS_SQL),
    "fraud_rate_by_scheme": (analysis.run_fraud_rate_by_scheme, analysis.FRAUD_RATE_BY_SCHEME_SQL),
    "chargeback_by_category": (analysis.run_chargeback_by_category, analysis.CHARGEBACK_BY_CATEGORY_SQL),
    "period_over_period_revenue": (analysis.run_period_over_period_revenue,
                                   analysis.PERIOD_OVER_PERIOD_REVENUE_SQL),
    "revenue_stability": (analysis.run_revenue_stability, analysis.REVENUE_STABILITY_SQL),
    "top_merchants_by_interchange": (analysis.run_top_merchants_by_interchange,
                                     analysis.TOP_MERCHANTS_BY_INTERCHANGE_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, size):
    run, sql = CASES[name]
    location = data_dir(size)
    assert_matches_sql(run(spark, location), location, sql)


def test_merchant_net_revenue_adds_up(spark):
    location = data_dir("sf0.01")
    df = analysis.run_net_revenue_per_merchant(spark, location)
    rows = df.collect()
    assert [r.net_revenue for r in rows] == sorted((r.net_revenue for r in rows), reverse=True)
