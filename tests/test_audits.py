"""Checks and audits against SQL statements, and on planted faults."""

from __future__ import annotations

import datetime as dt

import pytest

from paystar.operators.quality import check_accepted_values, check_not_null, check_relationship, check_unique
from paystar.plans import audits
from tests.conftest import assert_matches_sql, data_dir

CASES = {
    "duplicate_keys": (audits.run_duplicate_keys, audits.DUPLICATE_KEYS_SQL),
    "null_key_counts": (audits.run_null_key_counts, audits.NULL_KEY_COUNTS_SQL),
    "card_status_accepted_values": (audits.run_card_status_accepted_values, audits.CARD_STATUS_ACCEPTED_VALUES_SQL),
    "orphan_foreign_keys": (audits.run_orphan_foreign_keys, audits.ORPHAN_FOREIGN_KEYS_SQL),
    "merchant_name_collisions": (audits.run_merchant_name_collisions, audits.MERCHANT_NAME_COLLISIONS_SQL),
    "fee_recompute_audit": (audits.run_fee_recompute_audit, audits.FEE_RECOMPUTE_AUDIT_SQL),
    "card_expiry_audit": (audits.run_card_expiry_audit, audits.CARD_EXPIRY_AUDIT_SQL),
    "transaction_versions": (audits.run_transaction_versions, audits.TRANSACTION_VERSIONS_SQL),
    "quality_gate_report": (audits.run_quality_gate_report, audits.QUALITY_GATE_REPORT_SQL),
    "constraint_violations": (audits.run_constraint_violations, audits.CONSTRAINT_VIOLATIONS_SQL),
    "fact_validation_quarantine": (audits.run_fact_validation_quarantine, audits.FACT_VALIDATION_QUARANTINE_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, size):
    run, sql = CASES[name]
    location = data_dir(size)
    assert_matches_sql(run(spark, location), location, sql)


def test_quality_gate_has_27_checks(spark):
    rows = audits.run_quality_gate_report(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 27
    assert {r.check_name for r in rows} == {"unique", "not_null", "relationships", "accepted_values"}


def test_generic_checks_find_planted_faults(spark):
    # Small hand-made rows: a repeated key, a NULL key, an orphan and an odd status.
    rows = spark.createDataFrame([(1, 10, "active"), (1, 10, "active"), (2, None, "Active"), (3, 99, None)],
                                 "id long, parent long, status string")
    parents = spark.createDataFrame([(10,)], "parent long")
    assert [(r.id, r.row_count) for r in check_unique(rows, "id").collect()] == [(1, 2)]
    assert check_not_null(rows, "parent").count() == 1
    assert [r.id for r in check_relationship(rows, parents, "parent").collect()] == [3]
    assert [r.status for r in check_accepted_values(rows, "status", ["active"]).collect()] == ["Active"]


def test_leap_day_issue_expires_on_28_february(spark):
    cards = spark.createDataFrame(
        [(1, dt.date(2020, 2, 29), dt.date(2023, 2, 28)), (2, dt.date(2020, 2, 29), dt.date(2023, 3, 1)),
         (3, dt.date(2021, 5, 3), dt.date(2024, 5, 3)), (4, None, dt.date(2024, 5, 3))],
        "card_key long, date_issued date, expiry_date date")
    flagged = {r.card_key: r.expected_expiry for r in audits.card_expiry_audit(cards).collect()}
    assert flagged == {2: dt.date(2023, 2, 28), 4: None}
