"""The ledger beside the card schemes' postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.calendar import MICROS_PER_DAY, utc_midnight_micros
from paystar.functions.money import row_net_revenue
from paystar.operators.current import current_transactions
from paystar.plans.sqlparts import CURRENT_FACT_CTE
from paystar.sources.catalog import new_database, replace_table
from paystar.sources.tables import read_raw_table, read_settlements


def reconcile(fact: DataFrame, postings: DataFrame) -> DataFrame:
    """Every transaction's amount beside what was posted for it.

    ``fact`` is the current fact, ``postings`` holds each posting once.  Both
    are reduced to one row per transaction before they meet; postings without a
    transaction id share one row.  Nothing is dropped, so both totals add up.
    """
    posted = postings.groupBy("transaction_id").agg(
        F.count("*").alias("postings"), F.sum("settled_amount").alias("settled_amount"),
        F.min("posting_date").alias("first_posting_date"), F.max("posting_date").alias("last_posting_date"))
    both = fact.select("transaction_id", "transaction_amount").join(posted, "transaction_id", "full")
    settled = F.coalesce("settled_amount", F.lit(0)).cast("decimal(20,2)")
    difference = (settled - F.col("transaction_amount")).cast("decimal(21,2)")
    status = (F.when(F.col("transaction_amount").isNull(), "unknown").when(F.col("postings").isNull(), "unsettled")
              .when(difference == 0, "settled").when(difference > 0, "over").otherwise("under"))
    return both.select("transaction_id", "transaction_amount", F.coalesce("postings", F.lit(0)).alias("postings"),
                       settled.alias("settled_amount"), "first_posting_date", "last_posting_date",
                       difference.alias("difference"), status.alias("status"))


def settlement_reconciliation(fact: DataFrame, postings: DataFrame, database: str) -> DataFrame:
    """Stores the reconciliation, and apart from it the table ``settlement_exceptions`` with all breaks.

    Each run replaces both tables whole.  The breaks are read from the stored
    reconciliation, so that the two always agree.
    """
    found = replace_table(reconcile(fact, postings), f"{database}.settlement_reconciliation")
    replace_table(found.where("status != 'settled'"), f"{database}.settlement_exceptions")
    return found


def late_settlement_monitor(records: DataFrame, postings: DataFrame, dates: DataFrame, close_days: int = 3) -> DataFrame:
    """What each month's close misses: transactions posted late, apart from those whose records arrived late.

    A month closes at 00:00 UTC on day ``close_days + 1`` of the next month.
    ``records`` is the fact with all of its records: a transaction arrived in
    time if any of them was loaded before the close of its current month.
    """
    current = records.groupBy("transaction_id").agg(
        *(F.max_by(value, "loaded_at").alias(name) for name, value in
          {"date_key": F.col("date_key"), "transaction_amount": F.col("transaction_amount"), "_net": row_net_revenue()}.items()),
        F.min("loaded_at").alias("_arrived"))
    posted = postings.where("transaction_id is not null").groupBy("transaction_id").agg(F.min("posting_date").alias("_posted"))
    close = F.date_add(F.add_months(F.make_date("year", "month", F.lit(1)), 1), close_days)
    rows = current.join(posted, "transaction_id", "left").join(dates.select("date_key", "year", "month"), "date_key")
    arrival = F.when(F.unix_micros("_arrived") < utc_midnight_micros(close), "in time").otherwise("late")
    settlement = F.when(F.col("_posted").isNull(), "none").when(F.col("_posted") < close, "in time").otherwise("late")
    return rows.groupBy("year", "month", arrival.alias("arrival"), settlement.alias("settlement")).agg(
        F.count("*").alias("transactions"), F.sum("transaction_amount").alias("total_amount"), F.sum("_net").alias("net_revenue"))


def postings_as_known(records: DataFrame, postings: DataFrame) -> DataFrame:
    """Each posting beside the transaction record that the ledger held at the end of the posting day.

    Records and postings of a transaction are laid on one time line, on which a
    posting takes the last record before it.  So no posting is paired with all
    of its transaction's records.  ``ledger_state`` says what became of the
    record since: it is the ``latest`` one or was ``revised since``, it was
    ``not yet received``, or the transaction is ``unknown``.
    """
    record = F.struct("transaction_amount", "fraud_loss", "loaded_at")
    line = postings.select("*", (utc_midnight_micros(F.col("posting_date")) + MICROS_PER_DAY).alias("_at"), F.lit(0).alias("_kind")).unionByName(
        records.select("transaction_id", record.alias("_record"), F.unix_micros("loaded_at").alias("_at"), F.lit(1).alias("_kind")),
        allowMissingColumns=True)
    # Postings without a transaction id have nothing in common and are spread.
    own = Window.partitionBy("transaction_id", F.when(F.col("transaction_id").isNull(), F.col("settlement_id")))
    known = F.last("_record", ignorenulls=True).over(own.orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0))
    found = (line.withColumn("_known", known).withColumn("_latest", F.max("_record.loaded_at").over(own)).where("_kind = 0"))
    state = (F.when(F.col("_latest").isNull(), "unknown").when(F.col("_known").isNull(), "not yet received")
             .when(F.col("_latest") > F.col("_known.loaded_at"), "revised since").otherwise("latest"))
    return found.select("settlement_id", "transaction_id", "posting_date", "settled_amount",
                        F.col("_known.transaction_amount").alias("known_amount"), F.col("_known.fraud_loss").alias("known_fraud_loss"),
                        F.col("_known.loaded_at").alias("known_since"),
                        (F.col("settled_amount") - F.col("_known.transaction_amount")).alias("difference"), state.alias("ledger_state"))


def run_settlement_reconciliation(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    fact = current_transactions(read_raw_table(spark, location, "fact_transactions"))
    return settlement_reconciliation(fact, read_settlements(spark, location), database or new_database(spark))


def run_late_settlement_monitor(spark: SparkSession, location: str) -> DataFrame:
    return late_settlement_monitor(read_raw_table(spark, location, "fact_transactions"), read_settlements(spark, location),
                                   read_raw_table(spark, location, "dim_date"))


def run_postings_as_known(spark: SparkSession, location: str) -> DataFrame:
    return postings_as_known(read_raw_table(spark, location, "fact_transactions"), read_settlements(spark, location))


# --- DuckDB statements stating what each report returns ------------------------

SETTLEMENT_RECONCILIATION_SQL = f"""
WITH {CURRENT_FACT_CTE},
posted AS (SELECT transaction_id AS posted_id, count(*) AS postings, sum(settled_amount) AS settled, min(posting_date) AS first_day,
                  max(posting_date) AS last_day
           FROM (SELECT DISTINCT * FROM fact_settlements) GROUP BY 1)
SELECT coalesce(transaction_id, posted_id) AS transaction_id, transaction_amount, coalesce(postings, 0) AS postings,
       coalesce(settled, 0) AS settled_amount, first_day AS first_posting_date, last_day AS last_posting_date,
       coalesce(settled, 0) - transaction_amount AS difference,
       CASE WHEN transaction_amount IS NULL THEN 'unknown' WHEN postings IS NULL THEN 'unsettled'
            WHEN settled = transaction_amount THEN 'settled' WHEN settled > transaction_amount THEN 'over' ELSE 'under' END AS status
FROM cur FULL JOIN posted ON transaction_id = posted_id
"""

LATE_SETTLEMENT_MONITOR_SQL = f"""
WITH {CURRENT_FACT_CTE},
rows AS (SELECT d."year", d."month", f.*, make_date(d."year", d."month", 1) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS closing
         FROM cur f JOIN dim_date d ON f.date_key = d.date_key),
stated AS (SELECT *,
   CASE WHEN EXISTS (SELECT 1 FROM fact_transactions r WHERE r.transaction_id = rows.transaction_id
                     AND timezone('UTC', r.loaded_at) < closing) THEN 'in time' ELSE 'late' END AS arrival,
   coalesce((SELECT CASE WHEN min(posting_date) < closing THEN 'in time' WHEN min(posting_date) IS NOT NULL THEN 'late' END
             FROM fact_settlements s WHERE s.transaction_id = rows.transaction_id), 'none') AS settlement
  FROM rows)
SELECT "year", "month", arrival, settlement, count(*) AS transactions, sum(transaction_amount) AS total_amount,
       sum(interchange_fee - scheme_fee - fraud_loss) AS net_revenue
FROM stated GROUP BY 1, 2, 3, 4
"""

POSTINGS_AS_KNOWN_SQL = """
WITH postings AS (SELECT DISTINCT * FROM fact_settlements),
records AS (SELECT DISTINCT * FROM fact_transactions),
known AS (SELECT p.settlement_id, r.*
          FROM postings p JOIN records r ON p.transaction_id = r.transaction_id
           AND timezone('UTC', r.loaded_at) < p.posting_date + INTERVAL 1 DAY
          QUALIFY row_number() OVER (PARTITION BY p.settlement_id ORDER BY r.loaded_at DESC) = 1),
latest AS (SELECT transaction_id, max(loaded_at) AS last_load FROM records GROUP BY 1)
SELECT p.settlement_id, p.transaction_id, p.posting_date, p.settled_amount, k.transaction_amount AS known_amount,
       k.fraud_loss AS known_fraud_loss, k.loaded_at AS known_since, p.settled_amount - k.transaction_amount AS difference,
       CASE WHEN last_load IS NULL THEN 'unknown' WHEN k.loaded_at IS NULL THEN 'not yet received'
            WHEN last_load > k.loaded_at THEN 'revised since' ELSE 'latest' END AS ledger_state
FROM postings p LEFT JOIN known k ON p.settlement_id = k.settlement_id LEFT JOIN latest l ON p.transaction_id = l.transaction_id
"""
