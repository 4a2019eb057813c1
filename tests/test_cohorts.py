"""Customer cohorts against SQL and a small built case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paystar.plans import cohorts
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_cohorts_match_sql(spark, size):
    assert_matches_sql(cohorts.run_customer_retention_cohorts(spark, data_dir(size)), data_dir(size), cohorts.CUSTOMER_RETENTION_COHORTS_SQL)


def test_months_without_activity_appear(spark):
    # Made-up purchases: customer 1 buys in January and March, customer 2 in January, customer 3 first in March.
    dates = spark.createDataFrame([(m, dt.date(2024, m, 5), 2024, m) for m in range(1, 5)], "date_key long, date date, year int, month int")
    rows = [(1, 1, "1.00"), (1, 1, "2.00"), (1, 3, None), (2, 1, "0.00"), (3, 3, "0.00"), (4, 1, "0.00"), (None, 1, "0.00"), (1, 99, "0.00")]
    fact = spark.createDataFrame([(c, d, Decimal(5), Decimal(1), loss and Decimal(loss)) for c, d, loss in rows],
                                 "customer_key long, date_key long, interchange_fee decimal(10,2), scheme_fee decimal(10,2), fraud_loss decimal(10,2)")
    customers = spark.createDataFrame([(1,), (1,), (2,), (3,)], "customer_key long")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in cohorts.customer_retention_cohorts(fact, customers, dates).collect()}
    assert found == {("2024-01", "2024-01"): (0, 2, 2, 1.0, Decimal(9)), ("2024-01", "2024-02"): (1, 2, 0, 0.0, None),
                     ("2024-01", "2024-03"): (2, 2, 1, 0.5, None), ("2024-01", "2024-04"): (3, 2, 0, 0.0, None),
                     ("2024-03", "2024-03"): (0, 1, 1, 1.0, Decimal(4)), ("2024-03", "2024-04"): (1, 1, 0, 0.0, None)}
