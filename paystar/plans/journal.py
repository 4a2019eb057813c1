"""The revenue journal that accounting closes each month.

Every transaction record makes an entry with its net revenue, and one that
replaces an earlier record takes that record's revenue back.  Entries of a month
that is closed by the time the record is loaded go to the month still open, so
a closed month never changes.

What the journal holds depends only on which records have been loaded.  Each
load therefore rewrites the id ranges that it touches, and a load that comes
again after a stop books nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.calendar import month_index, utc_date
from paystar.operators.joins import attach
from paystar.sources.catalog import RANGE_WIDTH, merge_by_range, new_database, replace_partitions, replace_table
from paystar.sources.tables import read_raw_table


def entries(records: DataFrame, close_days: int = 3) -> DataFrame:
    """The journal's entries (id_range, booking, made, net); booking and made are numbered months.

    ``records`` has transaction_id, loaded_at, id_range, made (the transaction's
    month, NULL if unknown) and net.  A month closes at 00:00 UTC on day
    ``close_days + 1`` of the next one.
    """
    in_order = Window.partitionBy("transaction_id").orderBy("loaded_at")
    # From day close_days + 1 of a month on, the month before it is closed.
    day = F.date_sub(utc_date(F.col("loaded_at")), close_days)
    added, taken_back = F.struct("made", "net"), F.lag(F.struct("made", (-F.col("net")).alias("net"))).over(in_order)
    found = records.select("id_range", month_index(F.year(day), F.month(day)).alias("still_open"), F.array(added, taken_back).alias("both"))
    return (found.select("id_range", "still_open", F.inline("both")).where("made is not null")
            .select("id_range", F.greatest("made", "still_open").alias("booking"), "made", "net"))


def book(records: DataFrame, dates: DataFrame, database: str, close_days: int = 3, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Books a load of fact records in the stored table ``month_end_journal`` of ``database`` and returns it.

    Beside it the database keeps what later loads need: each record's month and
    net revenue, and the journal of each id range.
    """
    loss = F.coalesce("fraud_loss", F.lit(0))
    loaded = attach(records, dates.select("date_key", month_index().alias("made")), "date_key", ["made"]).select(
        "transaction_id", "loaded_at", "made", (F.col("interchange_fee") - F.col("scheme_fee") - loss).cast("decimal(12,2)").alias("net"))

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return (new if stored is None else stored.unionByName(new)).repartitionByRange("transaction_id").distinct()

    touched = merge_by_range(loaded, f"{database}.journal_records", "transaction_id", merge, range_width)
    parts = entries(touched, close_days).groupBy("booking", "made", "id_range").agg(F.count("*").alias("entries"), F.sum("net").alias("net"))
    replace_partitions(parts, f"{database}.journal_parts", ["id_range"])
    label = lambda month: F.format_string("%04d-%02d", F.floor(F.col(month) / 12), F.col(month) % 12 + 1)
    journal = records.sparkSession.table(f"{database}.journal_parts").groupBy("booking", "made").agg(
        F.sum("entries").alias("entries"), F.sum("net").cast("decimal(22,2)").alias("net_revenue"))
    return replace_table(journal.select(label("booking").alias("booking_month"), label("made").alias("transaction_month"), "entries", "net_revenue"),
                         f"{database}.month_end_journal")


def run_month_end_journal(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    return book(read_raw_table(spark, location, "fact_transactions"), read_raw_table(spark, location, "dim_date"), database or new_database(spark))


MONTH_END_JOURNAL_SQL = """
WITH r AS (SELECT transaction_id, loaded_at, timezone('UTC', loaded_at) - INTERVAL 3 DAY AS t, d."year" * 12 + d."month" - 1 AS made,
                  interchange_fee - scheme_fee - coalesce(fraud_loss, 0) AS net
           FROM (SELECT DISTINCT * FROM fact_transactions) f LEFT JOIN dim_date d ON f.date_key = d.date_key),
entries AS (SELECT made, net, year(t) * 12 + month(t) - 1 AS still_open FROM r
            UNION ALL SELECT lag(made) OVER w, -lag(net) OVER w, year(t) * 12 + month(t) - 1 FROM r
            WINDOW w AS (PARTITION BY transaction_id ORDER BY loaded_at)),
booked AS (SELECT greatest(made, still_open) AS b, made AS m, net FROM entries WHERE made IS NOT NULL)
SELECT printf('%04d-%02d', b // 12, b % 12 + 1) AS booking_month, printf('%04d-%02d', m // 12, m % 12 + 1) AS transaction_month,
       count(*) AS entries, sum(net) AS net_revenue
FROM booked GROUP BY b, m
"""
