"""The month-end journal: contents, later loads and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paystar.operators.current import current_transactions
from paystar.plans import journal
from paystar.sources.catalog import new_database
from paystar.sources.tables import read_raw_table
from tests.conftest import assert_matches_sql, assert_rows_match, data_dir, rows_of_spark


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_journal_matches_sql(spark, size):
    assert_matches_sql(journal.run_month_end_journal(spark, data_dir(size)), data_dir(size), journal.MONTH_END_JOURNAL_SQL)


def test_later_loads_leave_closed_months_alone(spark):
    records, dates = (read_raw_table(spark, data_dir("sf0.001"), name) for name in ["fact_transactions", "dim_date"])
    database = new_database(spark)
    load = lambda condition: journal.book(records.where(condition), dates, database, range_width=1_000)
    # At the end of 3 July, June is still open and May is closed.
    before = rows_of_spark(load("loaded_at < '2024-07-04'").where("booking_month < '2024-06'"))
    first = rows_of_spark(load("loaded_at < '2024-07-04'"))
    after = load("loaded_at >= '2024-07-04'")
    assert before and set(before) < set(first)
    assert_rows_match(rows_of_spark(after.where("booking_month < '2024-07'")), [r for r in first if r[0] < "2024-07"])
    assert_rows_match(rows_of_spark(load("loaded_at >= '2024-07-04' and transaction_id < 2000")), rows_of_spark(after))
    assert_matches_sql(after, data_dir("sf0.001"), journal.MONTH_END_JOURNAL_SQL)
    current = current_transactions(records).join(dates, "date_key").select(
        F.date_format("date", "yyyy-MM").alias("m"), F.expr("interchange_fee - scheme_fee - coalesce(fraud_loss, 0)").alias("net"))
    assert_rows_match(rows_of_spark(after.groupBy("transaction_month").agg(F.sum("net_revenue"))), rows_of_spark(current.groupBy("m").agg(F.sum("net"))))
