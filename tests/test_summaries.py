"""General grouping and slicing of the star against SQL with the same filters."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paystar.operators.current import current_transactions
from paystar.operators.slicing import slice_star
from paystar.operators.summaries import summarize
from paystar.plans.sqlparts import CURRENT_FACT_CTE
from paystar.sources.tables import read_star
from tests.conftest import assert_matches_sql, data_dir

TWO_SLICES_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT b.bank_type, d."year", count(*) AS transactions, sum(f.transaction_amount) AS total_amount
FROM cur f LEFT JOIN dim_bank b ON f.bank_key = b.bank_key JOIN dim_date d ON f.date_key = d.date_key
WHERE d.is_weekend AND f.card_key IN (SELECT card_key FROM dim_card WHERE card_type = 'premium')
GROUP BY 1, 2
"""


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_two_slices_combine(spark, size):
    star = read_star(spark, data_dir(size))
    star = replace(star, fact=current_transactions(star.fact))
    slices = {"dates": F.col("is_weekend"), "cards": F.col("card_type") == "premium"}
    by, measures = {"banks": ["bank_type"], "dates": ["year"]}, ["transactions", "total_amount"]
    assert_matches_sql(summarize(slice_star(star, slices), by, measures), data_dir(size), TWO_SLICES_SQL)
    assert_matches_sql(summarize(star, by, measures, slices), data_dir(size), TWO_SLICES_SQL)


def test_blank_groups_are_left_out_and_shared_names_told_apart(spark):
    star = read_star(spark, data_dir("sf0.01"))
    # Without a known loss there is no net revenue: every group of the year 2024 is blank.
    unknown = F.when(F.col("date_key") <= 365, F.col("fraud_loss"))
    star = replace(star, fact=current_transactions(star.fact).withColumn("fraud_loss", unknown))
    assert [r.year for r in summarize(star, {"dates": ["year"]}, ["net_revenue"]).collect()] == [2023]
    assert summarize(star, {"dates": ["year"]}, ["net_revenue", "transactions"]).count() == 3
    by_country = summarize(star, {"merchants": ["country"], "customers": ["country"], "dates": ["date_key"]}, ["transactions"])
    assert by_country.columns == ["merchants_country", "customers_country", "date_key", "transactions"]
    assert by_country.agg(F.sum("transactions")).first()[0] == star.fact.count()
