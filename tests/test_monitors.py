"""Monitors and sketches: SQL statements where exact, brute force and error
bounds where approximate."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from paystar.plans import sketches
from tests.conftest import data_dir, duck

_CURRENT = """WITH cur AS (SELECT * FROM fact_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)"""


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_distinct_cards_within_bounds(spark, size):
    location = data_dir(size)
    got = sketches.run_approx_distinct_cards_per_merchant_month(spark, location).toPandas()
    exact = duck(location).execute(f"""{_CURRENT}
        SELECT f.merchant_key, d."year", d."month", count(DISTINCT f.card_key) AS exact
        FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key JOIN dim_date d ON f.date_key = d.date_key
        GROUP BY ALL""").df()
    both = exact.merge(got, on=["merchant_key", "year", "month"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    err = (both["approx_cards"] - both["exact"]).abs() / both["exact"].clip(lower=1)
    assert (err <= 0.10).all()
    assert (err <= 0.05).mean() >= 0.95
    small = both[both["exact"] <= 100]
    assert (small["approx_cards"] == small["exact"]).all()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, size):
    location = data_dir(size)
    got = sketches.run_amount_quantiles_by_category(spark, location).toPandas()
    amounts = duck(location).execute(f"""{_CURRENT}
        SELECT m.business_category, f.transaction_amount AS amount
        FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key""").df()
    assert set(got["business_category"]) == set(amounts["business_category"])
    for _, row in got.iterrows():
        values = sorted(round(float(v), 2) for v in
                        amounts.loc[amounts["business_category"] == row["business_category"], "amount"])
        n = len(values)
        assert row["transactions"] == n
        for q, column in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == round(float(row[column]), 2)]
            assert positions, f"{column} is not one of the amounts"
            assert min(abs(p - exact_pos) for p in positions) <= 0.01 * n + 1e-9


def _brute_force_anomalies(location, weeks=8, threshold=3.0, min_history=4):
    con = duck(location)
    daily = con.execute(f"""{_CURRENT}
        SELECT d."date", count(f.transaction_id) AS transactions,
               coalesce(sum(f.interchange_fee - f.scheme_fee - f.fraud_loss), 0) AS net
        FROM dim_date d LEFT JOIN cur f ON f.date_key = d.date_key GROUP BY 1 ORDER BY 1""").df()
    daily["net"] = daily["net"].astype(float)
    flagged = set()
    rows = daily.to_dict("records")
    for i, row in enumerate(rows):
        history = [rows[j] for j in range(i - 7 * weeks, i, 7) if j >= 0]
        if len(history) < min_history:
            continue
        for key in ("transactions", "net"):
            values = pd.Series([h[key] for h in history], dtype=float)
            sd = values.std(ddof=1)
            constant = values.min() == values.max()
            if row[key] != values.min() if constant else abs((row[key] - values.mean()) / sd) > threshold:
                flagged.add(pd.Timestamp(row["date"]).date())
    return flagged
