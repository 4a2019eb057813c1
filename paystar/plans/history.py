"""What was known when: the history of every transaction, and views of the past built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.schemas import FACT_COLUMNS
from paystar.sources.catalog import RANGE_WIDTH, merge_by_range, new_database
from paystar.sources.tables import read_raw_table

HISTORY_COLUMNS = ["transaction_id", "version", *FACT_COLUMNS[1:], "valid_from", "valid_to", "is_current"]


def versions(records: DataFrame) -> DataFrame:
    """The versions of each transaction, from all of its records in any order.

    A record opens a version if any column but ``loaded_at`` differs from the
    record loaded before it.  ``resent_at`` lists the load times of the records
    that repeated the version: one that arrives late may fall between two of
    them and then needs them to tell which version applied afterwards.
    """
    in_order = Window.partitionBy("transaction_id").orderBy("loaded_at")
    content = F.struct(*FACT_COLUMNS)
    # Sorted ranges of ids serve all three steps and leave few files in each stored range.
    rows = (records.select(*FACT_COLUMNS, "loaded_at").repartitionByRange("transaction_id").distinct()
            .withColumn("opens", ~content.eqNullSafe(F.lag(content).over(in_order)))
            .withColumn("version", F.count_if("opens").over(in_order).cast("int")))
    found = rows.groupBy("transaction_id", "version").agg(
        *(F.first(c).alias(c) for c in FACT_COLUMNS[1:]), F.min("loaded_at").alias("valid_from"),
        F.sort_array(F.collect_list(F.when(~F.col("opens"), F.col("loaded_at")))).alias("resent_at"))
    by_version = Window.partitionBy("transaction_id").orderBy("version")
    found = found.withColumn("valid_to", F.lead("valid_from").over(by_version))
    return found.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS, "resent_at")


def records_of(history: DataFrame) -> DataFrame:
    """The records that a history was made of, each once."""
    loaded = F.explode(F.concat(F.array("valid_from"), "resent_at")).alias("loaded_at")
    return history.select(*FACT_COLUMNS, loaded)


def extend_history(records: DataFrame, table: str, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Fits ``records`` into the stored history ``table`` and returns it.

    Batches may come in any order and more than once: the history is always
    that of all records together.  Only the id ranges they fall in are
    rewritten.
    """
    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        new = new.select(*FACT_COLUMNS, "loaded_at")
        return versions(new if stored is None else records_of(stored).unionByName(new))

    merge_by_range(records, table, "transaction_id", merge, range_width)
    return records.sparkSession.table(table).select(*HISTORY_COLUMNS)


def as_known_at(history: DataFrame, moment: str) -> DataFrame:
    """Each transaction loaded by ``moment`` (SQL text of a timestamp) as it was known then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def snapshot_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row that two tables with the same columns don't hold equally often, with its copies in each.

    NULL equals NULL and no key is needed.  Copies are counted before the
    tables meet, so a row repeated very often is no burden.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"columns differ: {sorted(set(old.columns) ^ set(new.columns))}")
    sides = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    return (sides.groupBy(*old.columns).agg(F.sum("_old").alias("old_copies"), F.sum("_new").alias("new_copies"))
            .where("old_copies != new_copies"))


def run_transaction_history(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Extends the stored table ``transaction_history`` of ``database`` by the fact's records."""
    records = read_raw_table(spark, location, "fact_transactions")
    return extend_history(records, f"{database or new_database(spark)}.transaction_history")


# --- DuckDB statements -----------------------------------------------------------

_VALUES = ", ".join(FACT_COLUMNS[1:])
TRANSACTION_HISTORY_SQL = f"""
WITH records AS (SELECT DISTINCT * FROM fact_transactions),
marked AS (SELECT *, coalesce(ROW({_VALUES}) IS DISTINCT FROM lag(ROW({_VALUES})) OVER w, true)
                     OR row_number() OVER w = 1 AS opens
           FROM records WINDOW w AS (PARTITION BY transaction_id ORDER BY loaded_at)),
opened AS (SELECT * FROM marked WHERE opens)
SELECT transaction_id, CAST(row_number() OVER v AS INTEGER) AS version, {_VALUES}, loaded_at AS valid_from,
       lead(loaded_at) OVER v AS valid_to, lead(loaded_at) OVER v IS NULL AS is_current
FROM opened WINDOW v AS (PARTITION BY transaction_id ORDER BY loaded_at)
"""
