"""Streaming monthly revenue: final totals, several batches, restarts, replays."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from paystar.sources.catalog import new_database
from paystar.sources.tables import read_raw_table
from paystar.streaming import monthly_revenue as mr
from tests.conftest import assert_matches_sql, assert_rows_match, data_dir, duck, rows_of_duck, rows_of_spark


def test_matches_sql(spark):
    location = data_dir("odd")
    assert_matches_sql(mr.run_streaming_monthly_revenue(spark, location), location,
                       mr.STREAMING_MONTHLY_REVENUE_SQL)


def test_batches_in_load_order_restart_and_replay(spark):
    location = data_dir("odd")
    root = tempfile.mkdtemp(prefix="paystar-test-stream-")
    source = f"{root}/source"
    fact = read_raw_table(spark, location, "fact_transactions")
    period = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000 * 120))
    periods = sorted(r[0] for r in fact.select(period).distinct().collect())
    for p in periods:
        fact.where(period == p).coalesce(1).write.mode("append").parquet(source)
    dates = read_raw_table(spark, location, "dim_date")
    database = new_database(spark)
    totals = lambda: rows_of_spark(spark.table(f"{database}.monthly_revenue"))
    query = mr.start_monthly_revenue(spark, source, dates, database, f"{root}/checkpoint", max_files_per_trigger=1)
    query.awaitTermination()
    expected = rows_of_duck(duck(location), mr.STREAMING_MONTHLY_REVENUE_SQL)
    assert len(periods) > 1
    assert_rows_match(totals(), expected)

    # A restart on the same checkpoint finds nothing new and changes nothing.
    mr.start_monthly_revenue(spark, source, dates, database, f"{root}/checkpoint").awaitTermination()
    assert_rows_match(totals(), expected)

    # Nor does a batch that comes again.
    mr.apply_batch(fact.where(period == periods[0]), dates, database)
    assert_rows_match(totals(), expected)


def test_neighbouring_files_are_ignored(spark):
    root = tempfile.mkdtemp(prefix="paystar-test.parquet-")
    for name in ("fact_transactions", "dim_date"):
        read_raw_table(spark, data_dir("odd"), name).write.parquet(f"{root}/{name}.parquet")
    expected = rows_of_spark(mr.run_streaming_monthly_revenue(spark, root))
    moved = read_raw_table(spark, root, "fact_transactions").withColumn("transaction_id", F.col("transaction_id") + 10**9)
    moved.write.parquet(f"{root}/fact_transactions_old.parquet")
    assert expected
    assert_rows_match(rows_of_spark(mr.run_streaming_monthly_revenue(spark, root)), expected)
