"""Monthly revenue kept current while transaction records stream in.

Records arrive in load order; a transaction may be re-sent as an exact copy or
as a correction weeks later, and only its latest record counts.  Each
micro-batch is merged into a stored table of the records that currently count,
kept by ranges of transaction ids.  Every range has monthly totals of its own,
and a batch recomputes those of the ranges it touches.

What is stored depends only on which records have arrived.  Spark's file stream
remembers which files it has read, and a batch that comes again after a stop
gives the same tables.  No record is dropped for lateness: a correction
arriving a year later still replaces the original.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystar.functions.calendar import month_index
from paystar.operators.joins import attach
from paystar.plans.warehouse import upsert
from paystar.schemas import FACT_TRANSACTIONS
from paystar.session import fit_shuffles, scratch_path
from paystar.sources.catalog import RANGE_WIDTH, new_database, replace_partitions, replace_table
from paystar.sources.tables import read_raw_table


def apply_batch(records: DataFrame, dates: DataFrame, database: str, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Merge records into the stored ones and return the updated table ``monthly_revenue``."""
    spark = records.sparkSession
    rows = attach(records, dates.select("date_key", month_index().alias("month_index")), "date_key", ["month_index"]).select(
        "transaction_id", "loaded_at", "month_index", "interchange_fee", "scheme_fee", "fraud_loss")
    touched = upsert(rows, f"{database}.current_records", range_width=range_width)
    # Transactions without a known month keep their range present; they are left out of the totals.
    parts = touched.groupBy("id_range", "month_index").agg(
        F.count("*").alias("transactions"), F.sum("interchange_fee").alias("interchange"), F.sum("scheme_fee").alias("scheme"),
        F.sum("fraud_loss").alias("loss"), F.count_if(F.col("fraud_loss") > 0).alias("fraud"))
    replace_partitions(parts, f"{database}.revenue_by_range", ["id_range"])
    net = F.sum("interchange") - F.sum("scheme") - F.sum("loss")
    totals = spark.table(f"{database}.revenue_by_range").where("month_index is not null").groupBy("month_index").agg(
        F.sum("transactions").alias("transaction_count"), net.cast("decimal(22,2)").alias("net_revenue"), F.sum("fraud").alias("fraud_count"))
    return replace_table(totals.select(
        F.floor(F.col("month_index") / 12).cast("int").alias("year"), (F.col("month_index") % 12 + 1).cast("int").alias("month"),
        "transaction_count", "net_revenue", "fraud_count"), f"{database}.monthly_revenue")


def start_monthly_revenue(spark: SparkSession, source: str, dates: DataFrame, database: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet record files under ``source``; every batch updates ``monthly_revenue``."""
    reader = spark.readStream.schema(FACT_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, _: int) -> None:
        apply_batch(fit_shuffles(batch), dates, database)

    writer = reader.parquet(source).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def run_streaming_monthly_revenue(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Stream the fact table's records to completion and return the totals."""
    database = database or new_database(spark)
    # A file stream reads a folder or a glob; this glob matches the fact table alone.
    source = os.path.join(location, "fact_transactions[.]parquet")
    start_monthly_revenue(spark, source, read_raw_table(spark, location, "dim_date"), database,
                          scratch_path(spark, database, "stream")).awaitTermination()
    return spark.table(f"{database}.monthly_revenue")


STREAMING_MONTHLY_REVENUE_SQL = """
WITH cur AS (SELECT * FROM fact_transactions
             QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
SELECT d."year", d."month", count(*) AS transaction_count,
       sum(f.interchange_fee) - sum(f.scheme_fee) - sum(f.fraud_loss) AS net_revenue,
       count(*) FILTER (WHERE f.fraud_loss > 0) AS fraud_count
FROM cur f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2
"""
