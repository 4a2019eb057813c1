"""Reconciliation and past ledger states against SQL and small built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paystar.operators.current import current_transactions
from paystar.plans import settlements
from paystar.sources.catalog import new_database
from paystar.sources.tables import read_raw_table, read_settlements
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (settlements.run_settlement_reconciliation, settlements.SETTLEMENT_RECONCILIATION_SQL),
    (settlements.run_late_settlement_monitor, settlements.LATE_SETTLEMENT_MONITOR_SQL),
    (settlements.run_postings_as_known, settlements.POSTINGS_AS_KNOWN_SQL)])
def test_reports_match_sql(spark, size, job, sql):
    assert_matches_sql(job(spark, data_dir(size)), data_dir(size), sql)


def test_totals_add_up_and_reruns_replace_exceptions(spark):
    fact = current_transactions(read_raw_table(spark, data_dir("sf0.001"), "fact_transactions"))
    postings = read_settlements(spark, data_dir("sf0.001"))
    database = new_database(spark)
    settlements.settlement_reconciliation(fact, postings.limit(0), database)
    assert spark.table(f"{database}.settlement_exceptions").where("status = 'unsettled'").count() == fact.count()
    found = settlements.settlement_reconciliation(fact, postings, database)
    total = lambda df, column: df.selectExpr(f"sum({column})").first()[0]
    assert total(found, "settled_amount") == total(postings, "settled_amount")
    assert total(found, "transaction_amount") == total(fact, "transaction_amount")
    assert spark.table(f"{database}.settlement_exceptions").count() == found.where("status != 'settled'").count() > 0


def test_posting_takes_the_record_known_that_day(spark):
    # Made-up records of transaction 1, one of them loaded exactly at the end of the first posting day.
    at = lambda day, hour=0: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(1, Decimal("5.00"), None, at(2, 9)), (1, Decimal("5.00"), None, at(2, 9)), (1, Decimal("6.00"), Decimal("1.00"), at(3)), (2, Decimal("1.00"), None, at(9))],
        "transaction_id long, transaction_amount decimal(10,2), fraud_loss decimal(10,2), loaded_at timestamp")
    postings = spark.createDataFrame(
        [(k, t, dt.date(2024, 5, day), Decimal("5.00")) for k, t, day in [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 2), (5, 2, 9), (6, None, 9), (7, None, 9), (8, 3, 9)]],
        "settlement_id long, transaction_id long, posting_date date, settled_amount decimal(10,2)")
    found = {r.settlement_id: (r.known_amount and int(r.known_amount), r.ledger_state) for r in settlements.postings_as_known(records, postings).collect()}
    assert found == {1: (None, "not yet received"), 2: (5, "revised since"), 3: (6, "latest"), 4: (5, "revised since"), 5: (1, "latest"),
                     6: (None, "unknown"), 7: (None, "unknown"), 8: (None, "unknown")}
