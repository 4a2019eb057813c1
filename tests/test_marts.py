"""Marts and staging views against SQL statements of what they hold."""

from __future__ import annotations

import pytest

from paystar.plans import marts, staging
from tests.conftest import assert_matches_sql, data_dir

CASES = {
    "fct_transactions_mart": (marts.run_fct_transactions_mart, marts.FCT_TRANSACTIONS_SQL),
    "dim_merchant_mart": (marts.run_dim_merchant_mart, marts.DIM_MERCHANT_SQL),
    "dim_scheme_mart": (marts.run_dim_scheme_mart, marts.DIM_SCHEME_SQL),
    "dim_date_mart": (marts.run_dim_date_mart, marts.DIM_DATE_SQL),
    "dim_card_mart": (marts.run_dim_card_mart, marts.DIM_CARD_SQL),
    "dim_customer_mart": (marts.run_dim_customer_mart, marts.DIM_CUSTOMER_SQL),
    "dim_bank_mart": (marts.run_dim_bank_mart, marts.DIM_BANK_SQL),
    "transactions_enriched": (marts.run_transactions_enriched, marts.TRANSACTIONS_ENRICHED_SQL),
    "agg_merchant_metrics": (marts.run_agg_merchant_metrics, marts.AGG_MERCHANT_METRICS_SQL),
    "agg_card_metrics": (marts.run_agg_card_metrics, marts.AGG_CARD_METRICS_SQL),
    "staging_views": (staging.run_staging_views, staging.STAGING_DATES_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, size):
    run, sql = CASES[name]
    location = data_dir(size)
    assert_matches_sql(run(spark, location), location, sql)


def test_fact_mart_has_one_row_per_transaction(spark):
    location = data_dir("odd")
    fct = marts.run_fct_transactions_mart(spark, location)
    assert fct.count() == fct.select("transaction_id").distinct().count()


def test_enriched_keeps_every_transaction(spark):
    location = data_dir("odd")
    enriched = marts.run_transactions_enriched(spark, location)
    fct = marts.run_fct_transactions_mart(spark, location)
    assert enriched.count() == fct.count()


def test_staging_views_are_published(spark):
    staging.run_staging_views(spark, data_dir("sf0.001"))
    names = {t.name for t in spark.catalog.listTables()}
    assert {"stg_transactions", "stg_customers", "stg_cards", "stg_merchants", "stg_banks", "stg_schemes",
            "stg_dates"} <= names
    assert "loaded_at" not in spark.table("stg_transactions").columns
