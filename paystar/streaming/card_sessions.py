"""Sessions of card use, kept current while transaction records stream in.

A session is a run of a card's transactions whose days are close together.  A
late record may extend one or join two, and a correction may move a transaction
to another card or day.  So each micro-batch first finds the cards that its
transactions had so far, and then works out anew the sessions of these cards and
of those they have now.

Two stored tables hold what is needed for that: where each transaction counts,
by ranges of transaction ids, and each card's transactions, by ranges of cards.
The first is written last.  A batch that stops before can come again: it finds
the same cards and gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystar.operators.current import current_transactions
from paystar.operators.joins import saved_with_size
from paystar.plans.sqlparts import CURRENT_FACT_CTE
from paystar.plans.warehouse import upsert
from paystar.schemas import FACT_TRANSACTIONS
from paystar.session import fit_shuffles, scratch_path
from paystar.sources.catalog import RANGE_WIDTH, merge_by_range, new_database, replace_partitions
from paystar.sources.tables import read_raw_table


def sessions(uses: DataFrame, gap_days: int = 3) -> DataFrame:
    """Sessions of transactions (card_key, date, merchant_key, transaction_amount, id_range).

    The days of a card are numbered by session first, so the window has one row
    per card and day, however busy the card is.
    """
    by_day = Window.partitionBy("id_range", "card_key").orderBy("date")
    days = uses.select("id_range", "card_key", "date").distinct()
    starts = F.coalesce(F.datediff("date", F.lag("date").over(by_day)) > gap_days, F.lit(True))
    numbered = days.withColumn("starts", starts).withColumn("session", F.count_if("starts").over(by_day)).drop("starts")
    return (uses.join(numbered, ["id_range", "card_key", "date"]).groupBy("id_range", "card_key", "session")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("transactions"),
                 F.count_distinct("merchant_key").alias("merchants"), F.sum("transaction_amount").alias("total_amount"))
            .select("card_key", "first_day", "last_day", "transactions", "merchants", "total_amount", "id_range"))


def apply_batch(records: DataFrame, dates: DataFrame, database: str, gap_days: int = 3, range_width: int = RANGE_WIDTH) -> None:
    """Merges records into the stored sessions, table ``card_sessions`` of ``database``."""
    spark = records.sparkSession
    known, uses = f"{database}.session_records", f"{database}.card_uses"
    columns = ["transaction_id", "loaded_at", "card_key", "date", "merchant_key", "transaction_amount"]
    new = records.join(dates.select("date_key", "date"), "date_key", "left").select(*columns)
    if spark.catalog.tableExists(known):
        in_range = F.floor(F.col("transaction_id") / range_width).cast("bigint")
        ranges = [r.id_range for r in new.select(in_range.alias("id_range")).distinct().collect()]
        stored = spark.table(known).where(F.col("id_range").isin(ranges)).select(*columns)
        before = stored.join(new.select("transaction_id").distinct(), "transaction_id", "left_semi")
        # An old place of a transaction takes part too, so that its card's range is worked out again.
        versions = before.unionByName(new)
    else:
        versions = new
    latest = F.max("loaded_at").over(Window.partitionBy("transaction_id")).alias("latest")
    # Saved once for all steps below; both the distinct records and the latest ones are found in one shuffle.
    saved, _ = saved_with_size(versions.repartition("transaction_id").distinct().select("*", latest))
    changed = saved.where("card_key is not null")

    def merge(stored: DataFrame | None, changed: DataFrame) -> DataFrame:
        now = changed.where("loaded_at = latest and date is not null").drop("latest")
        kept = now if stored is None else stored.join(changed.select("transaction_id").distinct(), "transaction_id", "left_anti").unionByName(now)
        return kept.repartitionByRange("card_key")

    places = changed.select(F.floor(F.col("card_key") / range_width).cast("bigint").alias("id_range")).distinct().collect()
    touched = merge_by_range(changed, uses, "card_key", merge, range_width, places)
    replace_partitions(sessions(touched, gap_days), f"{database}.card_sessions", ["id_range"], within=places)
    # Earlier places that are among the saved records are of the same transactions, of which the latest is stored.
    upsert(saved.select(*columns), known, range_width=range_width)


def start_card_sessions(spark: SparkSession, source: str, dates: DataFrame, database: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, gap_days: int = 3, range_width: int = RANGE_WIDTH) -> StreamingQuery:
    """Start the stream over Parquet record files under ``source``; it ends once all files are read."""
    reader = spark.readStream.schema(FACT_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(lambda batch, _: apply_batch(fit_shuffles(batch), dates, database, gap_days, range_width))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_card_sessions(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Stream the fact table's records to completion and return the stored sessions."""
    database = database or new_database(spark)
    # A file stream reads a folder or a glob; this glob matches the fact table alone.
    source = os.path.join(location, "fact_transactions[.]parquet")
    start_card_sessions(spark, source, read_raw_table(spark, location, "dim_date"), database, scratch_path(spark, database, "stream")).awaitTermination()
    return spark.table(f"{database}.card_sessions").drop("id_range")


CARD_SESSIONS_SQL = f"""
WITH {CURRENT_FACT_CTE},
rows AS (SELECT card_key, merchant_key, transaction_amount, d."date" AS day FROM cur JOIN dim_date d ON cur.date_key = d.date_key
         WHERE card_key IS NOT NULL),
marked AS (SELECT *, coalesce(day - lag(day) OVER (PARTITION BY card_key ORDER BY day) > 3, true) AS starts FROM rows),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY card_key ORDER BY day, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT card_key, min(day) AS first_day, max(day) AS last_day, count(*) AS transactions, count(DISTINCT merchant_key) AS merchants,
       sum(transaction_amount) AS total_amount
FROM numbered GROUP BY card_key, session
"""
