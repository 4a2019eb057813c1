"""Training data for fraud models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.calendar import utc_date
from paystar.functions.money import is_fraud
from paystar.plans.sqlparts import CURRENT_FACT_CTE
from paystar.sources.catalog import new_database, replace_table
from paystar.sources.tables import read_raw_table


def _history(known: DataFrame, key: str, sums: dict[str, str]) -> DataFrame:
    """For each value of ``key`` and day of a current transaction, sums over the records that count on that day.

    A record adds its values on its first day and takes them back after its
    last, so running totals give the sums and no row meets another one's
    history.  Records of the same days are added up first: a busy merchant has
    few rows a day.  Only then are they brought together by ``key`` and split
    into their days, so that each is shuffled as one row.
    """
    def line(day: str, sign: int) -> Column:
        return F.struct(F.expr(day).alias("day"), *((F.lit(sign) * F.col(name)).alias(name) for name in sums), (F.lit(sign == 0) & F.col("asked")).alias("asked"))

    spans = (known.where(F.col(key).isNotNull()).groupBy(key, "day", "from_day", "to_day")
             .agg(*(F.sum(F.expr(value)).alias(name) for name, value in sums.items()), F.max("is_current").alias("asked")))
    lines = (spans.where("asked or from_day <= to_day").repartition(key)
             .select(key, (F.col("from_day") <= F.col("to_day")).alias("counts"), F.inline(F.array(line("from_day", 1), line("to_day + 1", -1), line("day", 0))))
             .where("asked or counts"))
    so_far = Window.partitionBy(key).orderBy("day")  # takes in all lines of the day, so they have the same totals
    return lines.select(key, "day", "asked", *(F.sum(name).over(so_far).alias(name) for name in sums)).where("asked").distinct().drop("asked")


def fraud_training_features(records: DataFrame, dates: DataFrame, history_days: int = 30) -> DataFrame:
    """Each current transaction with its card's and merchant's recent history as known before its day.

    The history of a day holds the transactions of the ``history_days`` days
    before it, each by the latest record loaded before the day began.  What was
    loaded later, such as the discovery of a fraud, never changes it.

    ``records`` has all records of the fact.  A record counts on the days from
    the one after it was loaded until it is replaced, as far as they follow its
    transaction within ``history_days``.
    """
    loaded = F.unix_date(utc_date(F.col("loaded_at")))
    in_order = Window.partitionBy("transaction_id").orderBy("loaded_at")
    # All steps below need the same columns here, so Spark shuffles the records once for all of them.
    versions = (records.select("transaction_id", "card_key", "merchant_key", "date_key", "transaction_amount", "fraud_loss", "loaded_at")
                .repartition("transaction_id").distinct()
                .withColumn("replaced", F.lead(loaded).over(in_order)).withColumn("is_current", F.lead(F.lit(True)).over(in_order).isNull()))
    known = (versions.join(dates.select("date_key", F.unix_date("date").alias("day")), "date_key")
             .withColumn("from_day", F.greatest("day", loaded) + 1).withColumn("to_day", F.least(F.col("day") + history_days, "replaced")))
    fraud = "cast(coalesce(fraud_loss > 0, false) as int)"
    cards = _history(known, "card_key", {"card_transactions": "1", "card_cents": "cast(100 * transaction_amount as bigint)", "card_frauds": fraud})
    merchants = _history(known, "merchant_key", {"merchant_transactions": "1", "merchant_frauds": fraud})
    rows = known.where("is_current").select("transaction_id", "card_key", "merchant_key", "day", "transaction_amount", is_fraud().alias("is_fraud"))
    found = rows.join(cards, ["card_key", "day"], "left").join(merchants, ["merchant_key", "day"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return found.select("transaction_id", F.date_from_unix_date("day").alias("transaction_date"), "transaction_amount", count("card_transactions"),
                        (F.coalesce("card_cents", F.lit(0)) * F.expr("0.01")).cast("decimal(20,2)").alias("card_amount"), count("card_frauds"),
                        count("merchant_transactions"), count("merchant_frauds"), "is_fraud")


def run_fraud_training_features(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Stores the table ``fraud_training_features`` in ``database`` and returns it."""
    found = fraud_training_features(read_raw_table(spark, location, "fact_transactions"), read_raw_table(spark, location, "dim_date"))
    return replace_table(found, f"{database or new_database(spark)}.fraud_training_features")


FRAUD_TRAINING_FEATURES_SQL = f"""
WITH {CURRENT_FACT_CTE},
rows AS (SELECT cur.*, d."date" AS day FROM cur JOIN dim_date d ON cur.date_key = d.date_key),
versions AS (SELECT *, lead(loaded_at) OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS replaced
             FROM (SELECT DISTINCT * FROM fact_transactions)),
known AS (SELECT v.*, d."date" AS made FROM versions v JOIN dim_date d ON v.date_key = d.date_key),
card AS (SELECT r.transaction_id, count(*) AS n, sum(k.transaction_amount) AS amount, count(*) FILTER (WHERE k.fraud_loss > 0) AS frauds
         FROM rows r JOIN known k ON k.card_key = r.card_key AND k.made BETWEEN r.day - 30 AND r.day - 1
          AND timezone('UTC', k.loaded_at) < r.day AND (k.replaced IS NULL OR timezone('UTC', k.replaced) >= r.day)
         GROUP BY 1),
merchant AS (SELECT r.transaction_id, count(*) AS n, count(*) FILTER (WHERE k.fraud_loss > 0) AS frauds
             FROM rows r JOIN known k ON k.merchant_key = r.merchant_key AND k.made BETWEEN r.day - 30 AND r.day - 1
              AND timezone('UTC', k.loaded_at) < r.day AND (k.replaced IS NULL OR timezone('UTC', k.replaced) >= r.day)
             GROUP BY 1)
SELECT r.transaction_id, r.day AS transaction_date, r.transaction_amount, coalesce(c.n, 0) AS card_transactions,
       coalesce(c.amount, 0) AS card_amount, coalesce(c.frauds, 0) AS card_frauds, coalesce(m.n, 0) AS merchant_transactions,
       coalesce(m.frauds, 0) AS merchant_frauds, coalesce(r.fraud_loss > 0, false) AS is_fraud
FROM rows r LEFT JOIN card c ON r.transaction_id = c.transaction_id LEFT JOIN merchant m ON r.transaction_id = m.transaction_id
"""
