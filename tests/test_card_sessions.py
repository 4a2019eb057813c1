"""Streaming card sessions: final result, any order and split, corrections, replays."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from paystar.schemas import FACT_TRANSACTIONS
from paystar.sources.catalog import new_database
from paystar.sources.tables import read_raw_table
from paystar.streaming import card_sessions as cs
from tests.conftest import assert_matches_sql, data_dir


def test_matches_sql(spark):
    assert_matches_sql(cs.run_card_sessions(spark, data_dir("odd")), data_dir("odd"), cs.CARD_SESSIONS_SQL)


def test_several_files_in_any_order(spark, tmp_path):
    fact = read_raw_table(spark, data_dir("sf0.001"), "fact_transactions")
    for part in [2, 0, 1]:
        fact.where(F.pmod(F.hash("transaction_id", "loaded_at"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    database = new_database(spark)
    dates = read_raw_table(spark, data_dir("sf0.001"), "dim_date")
    for _ in range(2):  # a restart finds nothing new
        cs.start_card_sessions(spark, f"{tmp_path}/in", dates, database, f"{tmp_path}/checkpoint", max_files_per_trigger=1, range_width=100).awaitTermination()
    assert_matches_sql(spark.table(f"{database}.card_sessions").drop("id_range"), data_dir("sf0.001"), cs.CARD_SESSIONS_SQL)


def test_corrections_join_split_and_empty_sessions(spark):
    # Made-up records (transaction, card, day, load hour): 3 joins two sessions and leaves again, 4 moves to card 50, 5 loses its card.
    changes = [(1, 7, 1, 0), (2, 7, 7, 1), (3, 7, 4, 2), (3, 7, 20, 3), (4, 8, 1, 4), (4, 50, 1, 5), (5, 9, 2, 6), (5, None, 2, 7), (6, 7, 99, 8)]
    one = Decimal("1.00")
    at = lambda hour: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
    rows = [(t, 1, card, 5, 1, 1, day, one, one, one, one, None, False, at(hour)) for t, card, day, hour in changes]
    dates = spark.createDataFrame([(i, dt.date(2024, 1, i)) for i in range(1, 31)], "date_key long, date date")
    expected = [(7, 1, 1), (7, 7, 7), (7, 20, 20), (50, 1, 1)]
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        database = new_database(spark)
        for batch in [rows[:4], rows[4:], rows[2:5]]:  # the last one comes again
            cs.apply_batch(spark.createDataFrame(batch, FACT_TRANSACTIONS), dates, database, range_width=10)
        found = spark.table(f"{database}.card_sessions").orderBy("card_key", "first_day").collect()
        assert [(r.card_key, r.first_day.day, r.last_day.day) for r in found] == expected


def test_first_batch_is_read_once(spark):
    # Made-up records: a copy, a correction and one without a card.
    one = Decimal("1.00")
    changes = [(1, 7, 1, 0), (1, 7, 1, 0), (2, 7, 3, 1), (2, 7, 9, 2), (3, None, 4, 3)]
    rows = [(t, 1, card, 5, 1, 1, day, one, one, one, one, None, False, dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)) for t, card, day, hour in changes]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    records = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), FACT_TRANSACTIONS)
    dates = spark.createDataFrame([(i, dt.date(2024, 1, i)) for i in range(1, 31)], "date_key long, date date")
    database = new_database(spark)
    cs.apply_batch(records, dates, database)
    assert read.value == len(rows)
    assert sorted((r.card_key, r.first_day.day) for r in spark.table(f"{database}.card_sessions").collect()) == [(7, 1), (7, 9)]
