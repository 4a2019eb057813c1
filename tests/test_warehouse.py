"""Warehouse jobs: what they store, reruns, partial refreshes and merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paystar.plans import audits, marts, reports, warehouse
from paystar.schemas import FOREIGN_KEYS, RAW_TABLES
from paystar.sources.catalog import new_database, replace_partitions, replace_table
from paystar.sources.tables import read_raw_table, read_star
from tests.conftest import assert_matches_sql, assert_rows_match, data_dir, rows_of_spark

CASES = {
    "raw_star_load": (warehouse.run_raw_star_load, warehouse.RAW_STAR_LOAD_SQL),
    "table_full_refresh": (warehouse.run_table_full_refresh, warehouse.TABLE_FULL_REFRESH_SQL),
    "bi_snapshot_import": (warehouse.run_bi_snapshot_import, warehouse.BI_SNAPSHOT_IMPORT_SQL),
    "mart_build": (warehouse.run_mart_build, warehouse.MART_BUILD_SQL),
    "transactions_upsert": (warehouse.run_transactions_upsert, warehouse.TRANSACTIONS_UPSERT_SQL),
    "incremental_fact_refresh": (warehouse.run_incremental_fact_refresh, warehouse.INCREMENTAL_FACT_REFRESH_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, size):
    run, sql = CASES[name]
    location = data_dir(size)
    assert_matches_sql(run(spark, location), location, sql)


def test_full_refresh_twice_replaces(spark):
    database = new_database(spark)
    for _ in range(2):
        again = warehouse.run_table_full_refresh(spark, data_dir("sf0.001"), database)
    assert again.count() == read_raw_table(spark, data_dir("sf0.001"), "fact_transactions").count()


def test_failed_write_leaves_the_table_as_it_was(spark):
    table = f"{new_database(spark)}.t"
    replace_table(spark.range(3), table)
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(spark.range(9).selectExpr("if(id = 8, raise_error('made-up failure'), id) as id"), table)
    assert spark.table(table).count() == 3
    assert replace_table(spark.range(5).selectExpr("id", "'x' as added"), table).columns == ["id", "added"]


def test_partitions_are_replaced_one_by_one(spark):
    table = f"{new_database(spark)}.t"
    frame = lambda rows: spark.createDataFrame(rows, "v string, a long, b int")
    replace_partitions(frame([("old", 1, 1), ("old", 1, None), ("old", None, 1), ("old", -2, 1)]), table, ["a", "b"])
    first = {r._metadata.file_path for r in spark.table(table).where("a = -2").select("_metadata").collect()}
    gone = spark.table(table).where("a = 1").select("a", "b").collect()
    written = replace_partitions(frame([("new", 1, None), ("new", 3, 3)]), table, ["a", "b"], within=gone)
    assert sorted(map(str, written)) == ["Row(a=1, b=None)", "Row(a=3, b=3)"]
    assert {tuple(r) for r in spark.table(table).collect()} == {("new", 1, None), ("old", None, 1), ("old", -2, 1), ("new", 3, 3)}
    assert first == {r._metadata.file_path for r in spark.table(table).where("a = -2").select("_metadata").collect()}
    assert replace_partitions(frame([]), table, ["a", "b"]) == []


def month_files(mart, condition):
    return {r.f for r in mart.where(condition).select(F.col("_metadata.file_path").alias("f")).distinct().collect()}


def test_incremental_equals_full_build(spark):
    location, database = data_dir("odd"), new_database(spark)
    warehouse.incremental_fact_refresh(spark, location, database)
    full = rows_of_spark(marts.run_fct_transactions_mart(spark, location))
    mart = lambda: spark.table(f"{database}.fct_transactions")
    assert_rows_match(rows_of_spark(mart().select(*marts.FCT_COLUMNS)), full)
    before = month_files(mart(), "year = 2023")
    # Records of one late month, applied a second time: only the months they touch are written.
    star = read_star(spark, location)
    late = star.fact.where("date_key > 700").where(~warehouse._before("2024-12-20"))
    written = warehouse.refresh_fact(late, star.dates, database)
    assert {(r.year, r.month) for r in written} == {(2024, 12)} or len(written) < 4
    assert before and before == month_files(mart(), "year = 2023")
    assert_rows_match(rows_of_spark(mart().select(*marts.FCT_COLUMNS)), full)


def test_upsert_ignores_order_and_repeats(spark):
    raw = read_raw_table(spark, data_dir("odd"), "fact_transactions")
    batches = [records for _, records in sorted(warehouse.load_month_batches(raw, months=6).items())]
    database = new_database(spark)
    for name, order in {"forward": [*batches, batches[0]], "backward": batches[::-1]}.items():
        for batch in order:
            warehouse.upsert(batch, f"{database}.{name}", range_width=5_000)
    forward, backward = (spark.table(f"{database}.{name}").select(*raw.columns) for name in ["forward", "backward"])
    assert_rows_match(rows_of_spark(forward), rows_of_spark(backward))
    assert forward.count() == raw.select("transaction_id").distinct().count()


def test_upsert_leaves_stored_files_alone_until_a_range_is_full(spark):
    columns = "transaction_id long, loaded_at timestamp, amount int"
    first = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), i) for i in range(10)], columns)
    second = spark.createDataFrame([(i, dt.datetime(2024, 2, 1), -i) for i in range(5, 15)], columns)
    table = f"{new_database(spark)}.transactions"

    def files():
        return {r[0] for r in spark.table(f"{table}_records").select(F.input_file_name()).distinct().collect()}

    def amounts():
        return sorted((r.transaction_id, r.amount) for r in spark.table(table).collect())

    warehouse.upsert(first, table, most_loads=2)
    before = files()
    warehouse.upsert(second, table, most_loads=2)
    both, expected = files(), [(i, i if i < 5 else -i) for i in range(15)]
    assert before < both and amounts() == expected
    warehouse.upsert(first, table, most_loads=2)
    assert not both & files() and spark.table(f"{table}_records").count() == 15 and amounts() == expected


def test_mart_build_withholds_summaries_on_failed_checks(spark):
    database = new_database(spark)
    _, checks = warehouse.mart_build(spark, data_dir("odd"), database)
    assert checks.count() == 27
    assert checks.where("table_name = 'fct_transactions' and failures > 0").count() > 0
    published = {t.name for t in spark.catalog.listTables(database)}
    assert {*warehouse.SNAPSHOT_TABLES, "mart_checks"} <= published
    assert not {"agg_merchant_metrics", "agg_card_metrics"} & published
    names = {t.name for t in spark.catalog.listTables()}
    assert "int_transactions_enriched" in names and "stg_dates" in names


def test_clean_star_publishes_both_summaries(spark, tmp_path):
    # The small star without the rows that fail a check: repeated customers, missing or unknown keys, odd card statuses.
    star = read_star(spark, data_dir("sf0.001"))
    clean = {name: star.table(name).distinct() for name in RAW_TABLES}
    clean["dim_card"] = clean["dim_card"].where(F.col("card_status").isin(audits.ACCEPTED_CARD_STATUSES))
    for key, dimension in FOREIGN_KEYS.items():
        clean["fact_transactions"] = clean["fact_transactions"].join(clean[dimension].select(key), key, "left_semi")
    for name, rows in clean.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    database = new_database(spark)
    fact, checks = warehouse.mart_build(spark, str(tmp_path), database)
    assert checks.where("failures > 0").collect() == [] and fact.count() > 0
    stored = read_star(spark, str(tmp_path))
    for name, build, dimension in [("agg_merchant_metrics", marts.agg_merchant_metrics, stored.merchants),
                                   ("agg_card_metrics", marts.agg_card_metrics, stored.cards)]:
        expected = rows_of_spark(build(marts.fct_transactions(stored.fact), dimension))
        assert expected
        assert_rows_match(rows_of_spark(spark.table(f"{database}.{name}")), expected)


def test_incremental_refresh_moves_corrected_transactions(spark):
    star = read_star(spark, data_dir("sf0.01"))
    database = new_database(spark)
    first = star.fact.where("loaded_at < '2023-07-01'")
    warehouse.refresh_fact(first, star.dates, database)
    one = first.where("date_key = 40").limit(1).collect()
    record = lambda day, change: (spark.createDataFrame(one, star.fact.schema).withColumn("date_key", F.lit(day).cast("bigint"))
                                  .withColumn("loaded_at", F.col("loaded_at") + F.expr(change)).select(*star.fact.columns))
    # A made-up correction that moves a transaction to another month, an older
    # record dated a third month, which must change nothing, and an empty batch.
    for batch in [record(100, "INTERVAL 400 DAYS"), record(400, "INTERVAL -1 DAYS"), first.limit(0)]:
        warehouse.refresh_fact(batch, star.dates, database)
    mart = spark.table(f"{database}.fct_transactions")
    assert [(r.year, r.month, r.date_key) for r in mart.where(F.col("transaction_id") == one[0].transaction_id).collect()] == [(2023, 4, 100)]
    assert mart.count() == first.select("transaction_id").distinct().count()


def test_month_emptied_by_a_correction_leaves_the_mart(spark):
    star = read_star(spark, data_dir("sf0.01"))
    # One transaction alone in its month, then a made-up correction that moves it a year on.
    one = spark.createDataFrame(star.fact.where("date_key = 10").limit(1).collect(), star.fact.schema)
    moved = one.withColumn("date_key", F.lit(400).cast("bigint")).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 500 DAYS"))
    database = new_database(spark)
    for batch in [one, moved]:
        warehouse.refresh_fact(batch, star.dates, database)
    assert [(r.year, r.month, r.date_key) for r in spark.table(f"{database}.fct_transactions").collect()] == [(2024, 2, 400)]


def test_summaries_and_role_datasets_are_stored(spark):
    location, database = data_dir("sf0.01"), new_database(spark)
    for _ in range(2):  # a rerun replaces the tables
        summary = marts.run_agg_merchant_metrics(spark, location, database)
        board = reports.run_role_kpi_board(spark, location, database)
    assert spark.table(f"{database}.agg_merchant_metrics").count() == summary.count() > 0
    assert board.count() == 7 and len([f for f in board.inputFiles() if "/role=Germany/" in f]) == 1


def test_fact_refresh_reads_the_records_seldom(spark):
    star = read_star(spark, data_dir("sf0.001"))
    rows = star.fact.collect()
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    records = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), star.fact.schema)
    database = new_database(spark)
    warehouse.refresh_fact(records, star.dates, database)
    assert read.value == len(rows)
    warehouse.refresh_fact(records, star.dates, database)
    assert read.value == 3 * len(rows)
    assert spark.table(f"{database}.fct_transactions").count() == star.fact.select("transaction_id").distinct().count()
