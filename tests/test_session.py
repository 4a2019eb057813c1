"""Session settings that follow the size of the tables read."""

from __future__ import annotations

import re

import pytest

from paystar.plans import history, journal, marts
from paystar.session import INITIAL_PARTITIONS, SHUFFLE_PARTITIONS_PER_SPLIT, fit_shuffles
from paystar.streaming import card_sessions, monthly_revenue
from tests.conftest import data_dir


@pytest.fixture
def many_splits(spark):
    """Reads a small table in many pieces, as Spark reads a large one."""
    settings = {"spark.sql.files.maxPartitionBytes": "4000", "spark.sql.files.openCostInBytes": "0", INITIAL_PARTITIONS: "8"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark.read.parquet(f"{data_dir('sf0.001')}/fact_transactions.parquet").rdd.getNumPartitions()
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_streamed_batches_get_more_partitions(spark, many_splits, monkeypatch, tmp_path):
    seen = []
    monkeypatch.setattr(monthly_revenue, "apply_batch", lambda batch, *_: seen.append(int(batch.sparkSession.conf.get(INITIAL_PARTITIONS))))
    dates = spark.createDataFrame([], "date_key long")
    query = monthly_revenue.start_monthly_revenue(spark, f"{data_dir('sf0.001')}/fact_transactions[.]parquet", dates, "unused", str(tmp_path))
    query.awaitTermination()
    assert seen == [SHUFFLE_PARTITIONS_PER_SPLIT * many_splits] and many_splits > 1


def planned_partitions(frame, capsys) -> set[int]:
    """Numbers of partitions that the plan's shuffles by key start with."""
    capsys.readouterr()
    frame.explain()
    return {int(number) for number in re.findall(r"hashpartitioning\([^)]*, (\d+)\)", capsys.readouterr().out)}


def test_fact_mart_gets_more_partitions(spark, many_splits, capsys):
    frame = marts.run_fct_transactions_mart(spark, data_dir("sf0.001"))
    assert planned_partitions(frame, capsys) == {SHUFFLE_PARTITIONS_PER_SPLIT * many_splits}


def test_enriched_transactions_get_more_partitions(spark, many_splits, capsys):
    frame = marts.run_transactions_enriched(spark, data_dir("sf0.001"))
    assert SHUFFLE_PARTITIONS_PER_SPLIT * many_splits in planned_partitions(frame, capsys)
    assert 8 not in planned_partitions(frame, capsys)


def test_card_session_batches_get_more_partitions(spark, many_splits, monkeypatch, tmp_path):
    seen = []
    monkeypatch.setattr(card_sessions, "apply_batch", lambda batch, *_: seen.append(int(batch.sparkSession.conf.get(INITIAL_PARTITIONS))))
    dates = spark.createDataFrame([], "date_key long")
    card_sessions.start_card_sessions(spark, f"{data_dir('sf0.001')}/fact_transactions[.]parquet", dates, "unused", str(tmp_path)).awaitTermination()
    assert seen == [SHUFFLE_PARTITIONS_PER_SPLIT * many_splits]


@pytest.mark.parametrize("run", [journal.run_month_end_journal, history.run_transaction_history])
def test_stored_tables_are_merged_in_more_partitions(spark, many_splits, run):
    run(spark, data_dir("sf0.001"))
    assert int(spark.conf.get(INITIAL_PARTITIONS)) == SHUFFLE_PARTITIONS_PER_SPLIT * many_splits


def test_partitions_follow_the_table_where_spark_merges_none(spark, tmp_path):
    spark.range(100_000).coalesce(1).write.parquet(str(tmp_path / "numbers"))
    size = sum(file.stat().st_size for file in (tmp_path / "numbers").glob("*.parquet"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in [*settings, "spark.sql.files.maxPartitionBytes"]}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        numbers = fit_shuffles(spark.read.parquet(str(tmp_path / "numbers")), partition_bytes=size // 40)
        assert 40 <= numbers.repartitionByRange("id").rdd.getNumPartitions() <= 42
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before["spark.sql.files.maxPartitionBytes"]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
