"""Warehouse jobs: load the raw layer, refresh tables, import the report
snapshot, build the tested marts, refresh the fact incrementally and merge
re-sent transaction records.

Every job stores its tables in a database of Spark's catalog.  Readers see a
table's previous rows until the new ones are complete, and a job stopped
part-way can simply be run again.  What a job returns is what it stored.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paystar.functions.calendar import MICROS_PER_DAY
from paystar.operators.current import current_transactions
from paystar.operators.joins import restrict_to, saved_with_size
from paystar.plans import audits
from paystar.plans import marts as mart_models
from paystar.plans import staging
from paystar.schemas import FACT_TRANSACTIONS, RAW_TABLES
from paystar.sources.catalog import RANGE_WIDTH, merge_by_range, new_database, replace_partitions, replace_table
from paystar.sources.tables import read_raw_table, read_star

# Mart name -> marts built on it, withheld when a check on it fails.
DOWNSTREAM = {
    "fct_transactions": ["agg_merchant_metrics", "agg_card_metrics"],
    "dim_merchant": ["agg_merchant_metrics"],
    "dim_card": ["agg_card_metrics"],
}

SNAPSHOT_TABLES = ["fct_transactions", "dim_customer", "dim_card", "dim_merchant", "dim_bank", "dim_scheme",
                   "dim_date"]
MONTH = ["year", "month"]


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give loaded rows exactly the declared columns and types of ``table``."""
    schema = RAW_TABLES[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_star_load(spark: SparkSession, location: str, database: str) -> DataFrame:
    """Store conformed copies of the seven raw tables.

    Rows are kept as read: repeats, NULLs and orphans included.
    """
    return _row_counts({name: replace_table(conform(read_raw_table(spark, location, name), name), f"{database}.{name}")
                        for name in RAW_TABLES})


def bi_snapshot_import(spark: SparkSession, location: str, database: str) -> DataFrame:
    """Copy the fact mart and six dimension marts, unchanged, into a snapshot
    whose tables are replaced whole on each refresh."""
    built = mart_models.build_marts(read_star(spark, location))
    return _row_counts({name: replace_table(built[name], f"{database}.{name}") for name in SNAPSHOT_TABLES})


def with_transaction_month(fct: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the transaction's calendar ``year`` and ``month`` (NULL when the
    date key is NULL or unknown), the fact mart's partition columns."""
    return fct.join(dates.select("date_key", *MONTH), "date_key", "left")


def _balanced(df: DataFrame) -> DataFrame:
    """Rows brought together by month for writing; adaptive execution splits busy months and merges quiet ones."""
    return df.hint("rebalance", *MONTH)


def mart_build(spark: SparkSession, location: str, database: str) -> tuple[DataFrame, DataFrame]:
    """Build, check and publish the marts.

    1. Publish the seven staging views and the enriched view (unstored).
    2. Store the fact mart, partitioned by transaction month, and the six
       dimension marts.
    3. Run the 27 checks on the stored marts and store their results.
    4. Build the two summaries from the stored marts, except those built on a
       mart that failed a check: the table of an earlier run then stays.

    Returns the fact mart and the check results.
    """
    star = read_star(spark, location)
    staging.publish_views(staging.staging_views(star))
    mart_models.transactions_enriched(star).createOrReplaceTempView("int_transactions_enriched")
    built = mart_models.build_marts(star)

    fct = _balanced(with_transaction_month(built["fct_transactions"], star.dates))
    stored = {"fct_transactions": replace_table(fct, f"{database}.fct_transactions", MONTH).select(*mart_models.FCT_COLUMNS)}
    for name in SNAPSHOT_TABLES[1:]:
        stored[name] = replace_table(built[name], f"{database}.{name}")
    checks = replace_table(audits.mart_checks(stored), f"{database}.mart_checks")
    failing = {r.table_name for r in checks.where("failures > 0").select("table_name").distinct().collect()}
    withheld = {mart for table in failing for mart in DOWNSTREAM.get(table, [])}
    for name, build, dimension in [("agg_merchant_metrics", mart_models.agg_merchant_metrics, "dim_merchant"),
                                   ("agg_card_metrics", mart_models.agg_card_metrics, "dim_card")]:
        if name not in withheld:
            replace_table(build(stored["fct_transactions"], stored[dimension]), f"{database}.{name}")
    return stored["fct_transactions"], checks


def _before(ts: str) -> Column:
    """Records loaded strictly before the UTC instant ``ts`` (``YYYY-MM-DD``)."""
    cutoff = F.unix_date(F.lit(ts).cast("date")).cast("bigint") * F.lit(MICROS_PER_DAY)
    return F.unix_micros("loaded_at") < cutoff


def _in_months(months: list[Row]) -> Column:
    """Rows of the given months; the filter names the partition columns, so only these months are read."""
    return reduce(Column.__or__, [F.col("year").eqNullSafe(m.year) & F.col("month").eqNullSafe(m.month) for m in months], F.lit(False))


def refresh_fact(records: DataFrame, dates: DataFrame, database: str, range_width: int = RANGE_WIDTH) -> list[Row]:
    """Apply records to the fact mart of ``database``, which is partitioned by month, and return the months rewritten.

    Only the months that the records touch are read and written: those they
    fall in and those that hold earlier versions of the same transactions.
    They are rebuilt from their stored rows plus the records, keeping the latest
    version of each transaction, so applying the same records again changes
    nothing.  A month whose last transaction moved away leaves the mart.

    Earlier versions are found through the table ``fct_transaction_months``
    from transaction id to month, kept by id range.
    """
    spark = records.sparkSession
    mart, lookup = f"{database}.fct_transactions", f"{database}.fct_transaction_months"

    def fact_rows(of: DataFrame) -> DataFrame:
        return with_transaction_month(mart_models.fct_transactions(of, also=["loaded_at"]), dates)

    def in_mart(months: list[Row]) -> DataFrame:
        return spark.table(mart).where(_in_months(months)).select("transaction_id", *MONTH)

    if not spark.catalog.tableExists(mart):
        written = replace_partitions(_balanced(fact_rows(records)), mart, MONTH)
        merge_by_range(in_mart(written), lookup, "transaction_id", lambda _, new: new, range_width)
        return written
    # Ids and months are all that the steps below need of the records, except for the new rows themselves.
    loaded, _ = saved_with_size(with_transaction_month(records, dates).select("transaction_id", *MONTH))
    id_range = F.floor(F.col("transaction_id") / range_width).cast("bigint").alias("id_range")
    ranges = loaded.select(id_range).distinct().collect()
    touched_ranges = [r.id_range for r in ranges]
    earlier = spark.table(lookup).where(F.col("id_range").isin(touched_ranges))
    touched = loaded.select(*MONTH).unionByName(restrict_to(earlier, loaded, "transaction_id").select(*MONTH)).distinct().collect()
    stored = spark.table(mart).where(_in_months(touched)).select(*records.columns)
    written = replace_partitions(_balanced(fact_rows(stored.unionByName(records))), mart, MONTH, within=touched)
    # Every loaded transaction is in one of the months just written; the others there keep the month they had.
    # Stored ids take little room in their files but much in memory, so they are sorted and not broadcast.
    merge_by_range(in_mart(written).where(id_range.isin(touched_ranges)), lookup, "transaction_id",
                   lambda old, new: old.join(new.hint("merge"), "transaction_id", "left_anti").unionByName(new), range_width, ranges)
    return written


def incremental_fact_refresh(spark: SparkSession, location: str, database: str, watermark: str = "2024-07-01") -> DataFrame:
    """Run 1 builds the mart from records loaded before ``watermark``; run 2
    applies the later records, rewriting only the months they touch.  Returns
    one row per stored partition with its row count and whether run 2
    rewrote it."""
    star = read_star(spark, location)
    refresh_fact(star.fact.where(_before(watermark)), star.dates, database)
    touched = refresh_fact(star.fact.where(~_before(watermark)), star.dates, database)
    counts = spark.table(f"{database}.fct_transactions").groupBy(*MONTH).agg(F.count(F.lit(1)).alias("transactions"))
    return counts.withColumn("rewritten", _in_months(touched))


def upsert(records: DataFrame, table: str, key: str = "transaction_id", range_width: int = RANGE_WIDTH, most_loads: int = 16) -> DataFrame:
    """Merge records into ``table``, which has the latest loaded record of each ``key``.

    Batches may come in any order and more than once.  A batch is stored beside
    the earlier ones in ``<table>_records``, by key range, and leaves their files
    alone; ``table`` is a view that takes the latest record of each key.  Once a
    range holds ``most_loads`` batches, the next one is merged with them into one.  Returns
    the table's rows in the ranges that the records fall in.
    """
    spark, store = records.sparkSession, f"{table}_records"
    id_range = F.coalesce(F.floor(F.col(key) / range_width), F.lit(-1)).cast("bigint").alias("id_range")
    stored = spark.table(store).select("id_range", "load").distinct().collect() if spark.catalog.tableExists(store) else []
    loads = Counter(r.id_range for r in stored)
    full = [n for n in loads if loads[n] >= most_loads]
    if full:  # only then do the records have to be read for their ranges
        full = [r.id_range for r in records.select(id_range).where(id_range.isin(full)).distinct().collect()]
    rows = records
    if full:
        rows = spark.table(store).where(F.col("id_range").isin(full)).select(*records.columns).unionByName(records)
    # One exchange serves the merge and leaves few files in each stored range.
    latest = current_transactions(rows.repartitionByRange(key), key=key)
    load = F.lit(max((r.load for r in stored), default=0) + 1).alias("load")
    written = replace_partitions(latest.select("*", id_range, load), store, ["id_range", "load"], within=[r for r in stored if r.id_range in full])
    values = ", ".join(f"max_by(`{c}`, loaded_at) AS `{c}`" for c in latest.columns if c not in (key, "loaded_at"))
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT `{key}`, {values}, max(loaded_at) AS loaded_at, id_range "
              f"FROM (SELECT /*+ REPARTITION(`{key}`) */ * FROM {store}) GROUP BY `{key}`, id_range")
    return spark.table(table).where(F.col("id_range").isin([r.id_range for r in written]))


def load_month_batches(raw_fact: DataFrame, months: int = 3) -> dict[str, DataFrame]:
    """Split records into batches by UTC load period of ``months`` months.

    The list of periods (a few dozen values) is all that reaches the driver.
    Each batch is a plain ``loaded_at`` range, so the Parquet reader skips the
    row groups of other periods instead of decoding the whole table per batch.
    """
    ts = F.timestamp_micros(F.unix_micros("loaded_at"))
    period = F.floor((F.year(ts) * 12 + F.month(ts) - 1) / months).cast("bigint")
    periods = sorted(r._period for r in raw_fact.select(period.alias("_period")).distinct().collect())

    def start(p: int) -> dt.datetime:
        year, month0 = divmod(p * months, 12)
        return dt.datetime(year, month0 + 1, 1, tzinfo=dt.timezone.utc)

    loaded = F.col("loaded_at")
    return {f"{p:08d}": raw_fact.where((loaded >= F.lit(start(p))) & (loaded < F.lit(start(p + 1))))
            for p in periods}


# --- jobs ----------------------------------------------------------------------


def run_raw_star_load(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    return raw_star_load(spark, location, database or new_database(spark))


def run_table_full_refresh(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Replace the table ``fact_transactions`` whole by the source rows."""
    return replace_table(read_raw_table(spark, location, "fact_transactions"), f"{database or new_database(spark)}.fact_transactions")


def run_bi_snapshot_import(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    return bi_snapshot_import(spark, location, database or new_database(spark))


def run_mart_build(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    fact, _ = mart_build(spark, location, database or new_database(spark))
    return fact


def run_incremental_fact_refresh(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    return incremental_fact_refresh(spark, location, database or new_database(spark))


def run_transactions_upsert(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Merge the records into the table ``transactions``, one load period after the other."""
    table = f"{database or new_database(spark)}.transactions"
    for _, records in sorted(load_month_batches(read_raw_table(spark, location, "fact_transactions")).items()):
        upsert(records, table)
    return spark.table(table).select(*[f.name for f in FACT_TRANSACTIONS.fields])


# --- DuckDB statements stating what each job returns -------------------------------

RAW_STAR_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)

TABLE_FULL_REFRESH_SQL = "SELECT * FROM fact_transactions"

_SNAPSHOT_COUNTS = {
    "fct_transactions": "SELECT count(DISTINCT transaction_id) FROM fact_transactions",
    "dim_customer": "SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customer)",
    "dim_card": "SELECT count(*) FROM dim_card",
    "dim_merchant": "SELECT count(*) FROM dim_merchant",
    "dim_bank": "SELECT count(*) FROM (SELECT DISTINCT * FROM dim_bank)",
    "dim_scheme": "SELECT count(*) FROM dim_scheme",
    "dim_date": "SELECT count(*) FROM dim_date",
}
BI_SNAPSHOT_IMPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, ({q}) AS row_count" for t, q in _SNAPSHOT_COUNTS.items())

MART_BUILD_SQL = mart_models.FCT_TRANSACTIONS_SQL

TRANSACTIONS_UPSERT_SQL = """
SELECT * FROM fact_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
"""

INCREMENTAL_FACT_REFRESH_SQL = """
WITH cur AS (SELECT * FROM fact_transactions
             QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1),
late AS (SELECT DISTINCT d."year", d."month"
         FROM fact_transactions f LEFT JOIN dim_date d ON f.date_key = d.date_key
         WHERE epoch_us(f.loaded_at) >= epoch_us(TIMESTAMP '2024-07-01 00:00:00'))
SELECT d."year", d."month", count(*) AS transactions,
       EXISTS (SELECT 1 FROM late l WHERE l."year" IS NOT DISTINCT FROM d."year"
               AND l."month" IS NOT DISTINCT FROM d."month") AS rewritten
FROM cur f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2
"""
