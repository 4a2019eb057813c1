"""Revenue forecasts: better than last year's month, and blind to what they forecast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paystar.operators.current import current_transactions
from paystar.plans import forecast
from paystar.sources.tables import read_star
from tests.conftest import data_dir, duck

ACTUAL_SQL = """
WITH cur AS (SELECT * FROM fact_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
SELECT merchant_key, strftime(d."date", '%Y-%m') AS m, sum(interchange_fee - scheme_fee - fraud_loss)
FROM cur JOIN dim_date d USING (date_key) JOIN dim_merchant USING (merchant_key) GROUP BY 1, 2
"""


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_beats_last_year(spark, size):
    actual = {(k, m): float(n or 0) for k, m, n in duck(data_dir(size)).execute(ACTUAL_SQL).fetchall()}
    rows = forecast.run_merchant_revenue_forecast(spark, data_dir(size)).collect()
    assert {(r.merchant_key, r.month) for r in rows} == {
        (k, m) for k, _ in actual for m in ["2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03"]}
    past = [r for r in rows if r.month < "2025"]
    assert all(float(r.actual) == pytest.approx(actual.get((r.merchant_key, r.month), 0)) for r in past)
    assert all(r.actual is None and r.forecast is not None for r in rows if r.month > "2025")
    year_ago = lambda r: actual.get((r.merchant_key, r.month.replace("2024", "2023")), 0)
    error = lambda guess: sum(abs(guess(r) - float(r.actual)) for r in past)
    assert error(lambda r: r.forecast) < 0.9 * error(year_ago)


def test_later_months_don_t_change_past_forecasts(spark):
    star = read_star(spark, data_dir("sf0.001"))
    fact = current_transactions(star.fact)
    changed = fact.withColumn("fraud_loss", F.when(F.col("date_key") < 640, F.col("fraud_loss")).otherwise(50).cast("decimal(10,2)"))
    found = [{(r.merchant_key, r.month): r.forecast for r in forecast.merchant_revenue_forecast(f, star.merchants, star.dates).collect()}
             for f in (fact, changed)]
    assert all(value == pytest.approx(found[1][key]) for key, value in found[0].items() if key[1] < "2025")
    assert any(value != pytest.approx(found[1][key]) for key, value in found[0].items() if key[1] > "2025")
