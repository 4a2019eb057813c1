"""Report datasets against SQL statements of the same measures."""

from __future__ import annotations

import pytest

from paystar.plans import reports
from tests.conftest import assert_matches_sql, data_dir

CASES = {
    "executive_kpis": (reports.run_executive_kpis, reports.EXECUTIVE_KPIS_SQL),
    "active_cards": (reports.run_active_cards, reports.ACTIVE_CARDS_SQL),
    "revenue_by_category": (reports.run_revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    "fraud_by_scheme_region": (reports.run_fraud_by_scheme_region, reports.FRAUD_BY_SCHEME_REGION_SQL),
    "chargeback_trend": (reports.run_chargeback_trend, reports.CHARGEBACK_TREND_SQL),
    "merchant_detail": (reports.run_merchant_detail, reports.MERCHANT_DETAIL_SQL),
    "measure_matrix": (reports.run_measure_matrix, reports.MEASURE_MATRIX_SQL),
    "column_totals": (reports.run_column_totals, reports.COLUMN_TOTALS_SQL),
    "kpi_display_labels": (reports.run_kpi_display_labels, reports.KPI_DISPLAY_LABELS_SQL),
    "role_kpi_board": (reports.run_role_kpi_board, reports.ROLE_KPI_BOARD_SQL),
    "role_reconciliation": (reports.run_role_reconciliation, reports.ROLE_RECONCILIATION_SQL),
    "slice_measures": (reports.run_slice_measures, reports.SLICE_MEASURES_SQL),
    "blocked_customer_exposure": (reports.run_blocked_customer_exposure, reports.BLOCKED_CUSTOMER_EXPOSURE_SQL),
    "card_profile_measures": (reports.run_card_profile_measures, reports.CARD_PROFILE_MEASURES_SQL),
    "issuer_bank_measures": (reports.run_issuer_bank_measures, reports.ISSUER_BANK_MEASURES_SQL),
    "scheme_monthly_statement": (reports.run_scheme_monthly_statement, reports.SCHEME_MONTHLY_STATEMENT_SQL),
    "top_merchant_names_by_net_revenue": (reports.run_top_merchant_names_by_net_revenue,
                                          reports.TOP_MERCHANT_NAMES_BY_NET_REVENUE_SQL),
    "top_merchants_by_net_revenue_key": (reports.run_top_merchants_by_net_revenue_key,
                                         reports.TOP_MERCHANTS_BY_NET_REVENUE_KEY_SQL),
    "role_top_merchant_names": (reports.run_role_top_merchant_names, reports.ROLE_TOP_MERCHANT_NAMES_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, size):
    run, sql = CASES[name]
    location = data_dir(size)
    assert_matches_sql(run(spark, location), location, sql)


def test_roles_partition_the_merchant_matched_revenue(spark):
    rows = reports.run_role_reconciliation(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 7
    assert sum(r.merchant_count for r in rows) > 0
    shares = [r.revenue_share_pct for r in rows if r.revenue_share_pct is not None]
    assert abs(float(sum(shares)) - 100.0) < 0.1


def test_unknown_role_is_rejected(spark):
    from paystar.operators.slicing import check_roles
    with pytest.raises(ValueError):
        check_roles([])
    with pytest.raises(ValueError):
        check_roles(["Atlantis"])
    assert check_roles(None) is None
