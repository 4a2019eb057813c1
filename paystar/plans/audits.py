"""Data-quality checks and audits over the raw tables and the marts.

Checks return their violations (an empty result is a pass) or counts of them.
The quality gate runs the 27 mart checks a build must pass before publishing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.functions.calendar import plus_years
from paystar.functions.pricing import expected_interchange_fee, expected_scheme_fee
from paystar.operators.current import current_transactions
from paystar.operators.joins import attach, restrict_to
from paystar.operators.quality import check_accepted_values, check_unique, orphan_references, with_orphan_keys
from paystar.plans import marts as mart_models
from paystar.plans.sqlparts import CURRENT_FACT_CTE
from paystar.schemas import FOREIGN_KEYS, NULLABLE, PRIMARY_KEYS, RAW_TABLES, STRING_LIMITS
from paystar.session import scratch_path
from paystar.sources.catalog import new_database, replace_table
from paystar.sources.tables import STAR_FIELDS, Star, read_star

# Card statuses the card mart accepts, compared exactly.
ACCEPTED_CARD_STATUSES = ["active", "frozen", "cancelled", "expired"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(df: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn one wide row of counts into one row per column name."""
    pairs = F.array(*[F.struct(F.lit(n).alias(label), F.col(n).alias(value)) for n in names])
    return df.select(F.explode(pairs).alias("_p")).select(f"_p.{label}", f"_p.{value}")


def duplicate_keys(star: Star) -> DataFrame:
    """Every non-NULL key value occurring in two or more rows of a raw table."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        dupes = check_unique(star.table(table), key)
        frames.append(dupes.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "row_count"))
    return _union(frames)


def null_key_counts(star: Star) -> DataFrame:
    """NULL rows of the fact's primary and foreign keys and of every dimension key."""
    fact_keys = ["transaction_id", *FOREIGN_KEYS]
    fact = star.fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in fact_keys])
    frames = [_stack(fact, fact_keys, "column_name", "null_rows")
              .select(F.lit("fact_transactions").alias("table_name"), "column_name", "null_rows")]
    for table, key in PRIMARY_KEYS.items():
        if table == "fact_transactions":
            continue
        frames.append(star.table(table).agg(F.count_if(F.col(key).isNull()).alias("null_rows"))
                      .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "null_rows"))
    return _union(frames)


def card_status_accepted_values(cards: DataFrame) -> DataFrame:
    """Card statuses outside the accepted list, with their card counts."""
    return check_accepted_values(cards, "card_status", ACCEPTED_CARD_STATUSES).withColumnRenamed("rows", "cards")


def orphan_foreign_keys(fact: DataFrame, star: Star) -> DataFrame:
    """Current transactions whose non-NULL foreign key has no dimension row."""
    parents = {fk: (star.table(dim), fk) for fk, dim in FOREIGN_KEYS.items()}
    return orphan_references(fact, "transaction_id", parents)


def merchant_name_collisions(merchants: DataFrame) -> DataFrame:
    """Names held by two or more merchant keys, compared exactly as stored."""
    return (merchants.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name")
            .agg(F.count_distinct("merchant_key").alias("merchant_count"))
            .where(F.col("merchant_count") > 1))


def fee_recompute_audit(fact: DataFrame, schemes: DataFrame) -> DataFrame:
    """Current transactions whose stored fees differ from the rate card's."""
    priced = attach(fact, schemes, "scheme_key", ["interchange_rate"], how="inner")
    priced = priced.select(
        "transaction_id", "interchange_fee",
        expected_interchange_fee(F.col("transaction_amount"), F.col("interchange_rate")).alias(
            "expected_interchange_fee"),
        "scheme_fee", expected_scheme_fee(F.col("transaction_amount")).alias("expected_scheme_fee"))
    return priced.where((F.col("interchange_fee") != F.col("expected_interchange_fee"))
                        | (F.col("scheme_fee") != F.col("expected_scheme_fee")))


def card_expiry_audit(cards: DataFrame, years: int = 3) -> DataFrame:
    """Cards whose expiry is not the issue date plus ``years`` calendar years."""
    expected = plus_years(F.col("date_issued"), years)
    out = cards.select("card_key", "date_issued", "expiry_date", expected.alias("expected_expiry"))
    return out.where(F.col("expiry_date").isNull() | F.col("date_issued").isNull()
                     | (F.col("expiry_date") != F.col("expected_expiry")))


def transaction_versions(raw_fact: DataFrame) -> DataFrame:
    """Transactions received more than once: records, distinct versions, load span.

    Two aggregations: identical records collapse first (grouping by every
    column, NULLs equal), then versions are counted per transaction.  Both work
    on rows dealt out by transaction, so the fact is shuffled once.
    """
    columns = raw_fact.columns
    distinct = raw_fact.repartition("transaction_id").groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct.groupBy("transaction_id").agg(
        F.sum("_copies").alias("records"), F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    return (per_id.where(F.col("records") > 1)
            .withColumn("corrected", F.col("versions") > 1))


def mart_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """The 27 mart checks with their failure counts (zero means pass):
    unique and not-null on the seven primary keys, not-null on the fact's six
    foreign keys, relationships from the fact to each dimension mart, and the
    accepted card statuses."""
    fct = marts["fct_transactions"]
    primary = {"fct_transactions": "transaction_id", "dim_merchant": "merchant_key",
               "dim_customer": "customer_key", "dim_card": "card_key", "dim_bank": "bank_key",
               "dim_scheme": "scheme_key", "dim_date": "date_key"}

    def row(table, column, check, failures_df):
        return failures_df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                  F.lit(check).alias("check_name"), F.col("failures").cast("bigint"))

    frames = []
    for table, key in primary.items():
        dupes = check_unique(marts[table], key).agg(F.count(F.lit(1)).alias("failures"))
        frames.append(row(table, key, "unique", dupes))
    fact_columns = ["transaction_id", *FOREIGN_KEYS]
    fact_nulls = fct.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in fact_columns])
    frames.append(_stack(fact_nulls, fact_columns, "column_name", "failures").select(
        F.lit("fct_transactions").alias("table_name"), "column_name", F.lit("not_null").alias("check_name"),
        F.col("failures").cast("bigint")))
    for table, key in primary.items():
        if table != "fct_transactions":
            nulls = marts[table].agg(F.count_if(F.col(key).isNull()).alias("failures"))
            frames.append(row(table, key, "not_null", nulls))
    parents = {fk: (marts[dim], fk) for fk, dim in FOREIGN_KEYS.items()}
    orphans = orphan_references(fct, "transaction_id", parents).groupBy("key_column").agg(
        F.count(F.lit(1)).alias("failures"))
    spark = fct.sparkSession
    columns = spark.createDataFrame([(fk,) for fk in FOREIGN_KEYS], "key_column string")
    frames.append(columns.join(orphans, "key_column", "left").select(
        F.lit("fct_transactions").alias("table_name"), F.col("key_column").alias("column_name"),
        F.lit("relationships").alias("check_name"), F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
    statuses = check_accepted_values(marts["dim_card"], "card_status", ACCEPTED_CARD_STATUSES).agg(
        F.count(F.lit(1)).alias("failures"))
    frames.append(row("dim_card", "card_status", "accepted_values", statuses))
    return _union(frames)


def constraint_violation_rows(star: Star) -> DataFrame:
    """Every raw row the warehouse's declared constraints would refuse, once per
    violated constraint: table, column, violation kind and the row as JSON."""
    frames = []
    references = {("fact_transactions", fk): (dim, fk) for fk, dim in FOREIGN_KEYS.items()}
    references[("dim_merchant", "bank_key")] = ("dim_bank", "bank_key")
    references[("dim_card", "customer_key")] = ("dim_customer", "customer_key")
    for table, schema in RAW_TABLES.items():
        df = star.table(table)
        record = F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record")
        checks = []
        for field in schema.fields:
            column = F.col(field.name)
            if (table, field.name) not in NULLABLE:
                checks.append(F.when(column.isNull(), F.struct(F.lit(field.name).alias("column_name"),
                                                                F.lit("null").alias("violation"))))
            if isinstance(field.dataType, T.StringType):
                limit = STRING_LIMITS.get((table, field.name), 100)
                checks.append(F.when(F.char_length(column) > limit,
                                     F.struct(F.lit(field.name).alias("column_name"),
                                              F.lit("too_long").alias("violation"))))
        parents = {column: (star.table(parent), parent_key)
                   for (child, column), (parent, parent_key) in references.items() if child == table}
        orphans = F.transform("orphan_keys", lambda key: F.struct(key.alias("column_name"), F.lit("orphan").alias("violation")))
        tested = with_orphan_keys(df, parents) if parents else df.withColumn("orphan_keys", F.array().cast("array<string>"))
        found = F.concat(F.array_compact(F.array(*checks)), orphans)
        frames.append(tested.select(record, F.explode(found).alias("_v")).select(
            F.lit(table).alias("table_name"), "_v.column_name", "_v.violation", "record"))
        key = PRIMARY_KEYS[table]
        repeated = restrict_to(df, check_unique(df, key).select(key), key)
        frames.append(repeated.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                                      F.lit("repeated_key").alias("violation"), record))
    return _union(frames)


def constraint_violations(quarantine: DataFrame) -> DataFrame:
    """Violating rows per table, column and kind, from the quarantined rows."""
    return quarantine.groupBy("table_name", "column_name", "violation").agg(F.count(F.lit(1)).alias("rows"))


def validate_transactions(star: Star) -> DataFrame:
    """Every raw transaction record with the sorted names of the rules it fails.

    The fact only meets small, broadcast sets of orphan values, so the hot
    merchant never concentrates a shuffle.
    """
    fact = with_orphan_keys(star.fact, {fk: (star.table(dim), fk) for fk, dim in FOREIGN_KEYS.items()})
    fact = attach(fact, star.schemes, "scheme_key", ["interchange_rate"])
    null_key = reduce(lambda a, b: a | b, [F.col(fk).isNull() for fk in FOREIGN_KEYS])
    fee_mismatch = F.col("interchange_rate").isNotNull() & (
        (F.col("interchange_fee") != expected_interchange_fee(F.col("transaction_amount"), F.col("interchange_rate")))
        | (F.col("scheme_fee") != expected_scheme_fee(F.col("transaction_amount"))))
    rules = {
        "bad_chargeback": F.col("is_chargeback") & ~F.coalesce(F.col("fraud_loss") > 0, F.lit(False)),
        "fee_mismatch": F.coalesce(fee_mismatch, F.lit(False)),
        "null_key": null_key,
        "null_loss": F.col("fraud_loss").isNull(),
        "orphan_key": F.size("orphan_keys") > 0,
    }
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]),
                       lambda x: x.isNotNull())
    return fact.select(*star.fact.columns, reasons.alias("reasons"))


# --- jobs ----------------------------------------------------------------------


def run_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    return duplicate_keys(read_star(spark, location))


def run_null_key_counts(spark: SparkSession, location: str) -> DataFrame:
    return null_key_counts(read_star(spark, location))


def run_card_status_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    return card_status_accepted_values(read_star(spark, location).cards)


def run_orphan_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return orphan_foreign_keys(current_transactions(star.fact), star)


def run_merchant_name_collisions(spark: SparkSession, location: str) -> DataFrame:
    return merchant_name_collisions(read_star(spark, location).merchants)


def run_fee_recompute_audit(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return fee_recompute_audit(current_transactions(star.fact), star.schemes)


def run_card_expiry_audit(spark: SparkSession, location: str) -> DataFrame:
    return card_expiry_audit(read_star(spark, location).cards)


def run_transaction_versions(spark: SparkSession, location: str) -> DataFrame:
    return transaction_versions(read_star(spark, location).fact)


def run_quality_gate_report(spark: SparkSession, location: str) -> DataFrame:
    """The 27 mart checks on marts built from the raw tables.  The fact mart
    is checkpointed once so the checks do not each repeat its deduplication."""
    built = mart_models.build_marts(read_star(spark, location))
    scratch_path(spark)
    built["fct_transactions"] = built["fct_transactions"].select(
        "transaction_id", *FOREIGN_KEYS).checkpoint()
    return mart_checks(built)


def run_constraint_violations(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Quarantine the violating raw rows with their violation kind in the table
    ``quarantine`` of ``database`` and report the counts from it."""
    database = database or new_database(spark)
    quarantine = replace_table(constraint_violation_rows(read_star(spark, location)), f"{database}.quarantine")
    return replace_table(constraint_violations(quarantine), f"{database}.constraint_report")


def run_fact_validation_quarantine(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Validate every received record in one pass.

    The records are stored once, partitioned by outcome.  The views
    ``quarantine`` (failing records, once per distinct record, with all reasons)
    and ``accepted`` of ``database`` each read their part.
    """
    database = database or new_database(spark)
    outcome = validate_transactions(read_star(spark, location)).withColumn("failed", (F.size("reasons") > 0).cast("int"))
    replace_table(outcome, f"{database}.validated", partition_by=["failed"])
    columns = ", ".join(c for c in outcome.columns if c not in ("failed", "reasons"))
    spark.sql(f"CREATE OR REPLACE VIEW {database}.accepted AS SELECT {columns} FROM {database}.validated WHERE failed = 0")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.quarantine AS SELECT DISTINCT {columns}, reasons FROM {database}.validated WHERE failed = 1")
    return spark.table(f"{database}.quarantine").select("transaction_id", "loaded_at", "reasons")


# --- DuckDB statements stating what each check returns ---------------------------

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in PRIMARY_KEYS.items())

NULL_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'fact_transactions' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows"
     f" FROM fact_transactions" for c in ["transaction_id", *FOREIGN_KEYS]]
    + [f"SELECT '{t}', '{k}', count(*) FILTER (WHERE {k} IS NULL) FROM {t}"
       for t, k in PRIMARY_KEYS.items() if t != "fact_transactions"])

CARD_STATUS_ACCEPTED_VALUES_SQL = """
SELECT card_status, count(*) AS cards FROM dim_card
WHERE card_status IS NOT NULL AND card_status NOT IN ('active', 'frozen', 'cancelled', 'expired')
GROUP BY 1
"""

ORPHAN_FOREIGN_KEYS_SQL = f"WITH {CURRENT_FACT_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT transaction_id, '{fk}' AS key_column, {fk} AS key_value FROM cur "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {fk} FROM {dim})"
    for fk, dim in FOREIGN_KEYS.items())

MERCHANT_NAME_COLLISIONS_SQL = """
SELECT merchant_name, count(DISTINCT merchant_key) AS merchant_count FROM dim_merchant
WHERE merchant_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT merchant_key) > 1
"""

FEE_RECOMPUTE_AUDIT_SQL = f"""
WITH {CURRENT_FACT_CTE},
p AS (SELECT f.transaction_id, f.interchange_fee,
             CAST(round(f.transaction_amount * s.interchange_rate, 2) AS DECIMAL(10,2)) AS expected_interchange_fee,
             f.scheme_fee, CAST(round(f.transaction_amount * 0.003, 2) AS DECIMAL(10,2)) AS expected_scheme_fee
      FROM cur f JOIN dim_scheme s ON f.scheme_key = s.scheme_key)
SELECT * FROM p WHERE interchange_fee <> expected_interchange_fee OR scheme_fee <> expected_scheme_fee
"""

CARD_EXPIRY_AUDIT_SQL = """
WITH e AS (SELECT card_key, date_issued, expiry_date,
                  CAST(date_issued + INTERVAL 36 MONTH AS DATE) AS expected_expiry FROM dim_card)
SELECT * FROM e WHERE expiry_date IS NULL OR date_issued IS NULL OR expiry_date <> expected_expiry
"""

TRANSACTION_VERSIONS_SQL = """
WITH c AS (SELECT transaction_id, count(*) AS records, min(loaded_at) AS first_loaded_at,
                  max(loaded_at) AS last_loaded_at
           FROM fact_transactions GROUP BY 1 HAVING count(*) > 1),
v AS (SELECT transaction_id, count(*) AS versions FROM (SELECT DISTINCT * FROM fact_transactions) GROUP BY 1)
SELECT c.transaction_id, c.records, v.versions, c.first_loaded_at, c.last_loaded_at, v.versions > 1 AS corrected
FROM c JOIN v ON c.transaction_id = v.transaction_id
"""

_FK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT 'fct_transactions', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM cur"
    for c in ["transaction_id", *FOREIGN_KEYS])
_MART_KEYS = {"fct_transactions": ("cur", "transaction_id"), "dim_merchant": ("dim_merchant", "merchant_key"),
              "dim_customer": ("cust", "customer_key"), "dim_card": ("dim_card", "card_key"),
              "dim_bank": ("bank", "bank_key"), "dim_scheme": ("dim_scheme", "scheme_key"),
              "dim_date": ("dim_date", "date_key")}
_UNIQUE = "\nUNION ALL\n".join(
    f"SELECT '{m}', '{k}', 'unique', (SELECT count(*) FROM (SELECT {k} FROM {src} WHERE {k} IS NOT NULL "
    f"GROUP BY {k} HAVING count(*) > 1))" for m, (src, k) in _MART_KEYS.items())
_DIM_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{m}', '{k}', 'not_null', (SELECT count(*) FROM {src} WHERE {k} IS NULL)"
    for m, (src, k) in _MART_KEYS.items() if m != "fct_transactions")
_RELATIONSHIPS = "\nUNION ALL\n".join(
    f"SELECT 'fct_transactions', '{fk}', 'relationships', "
    f"(SELECT count(*) FROM cur WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {fk} FROM {_MART_KEYS[dim][0]}))"
    for fk, dim in FOREIGN_KEYS.items())

QUALITY_GATE_REPORT_SQL = f"""
WITH {CURRENT_FACT_CTE},
cust AS (SELECT DISTINCT * FROM dim_customer),
bank AS (SELECT DISTINCT * FROM dim_bank),
checks(table_name, column_name, check_name, failures) AS (
{_UNIQUE}
UNION ALL
{_FK_NOT_NULL}
UNION ALL
{_DIM_NOT_NULL}
UNION ALL
{_RELATIONSHIPS}
UNION ALL
SELECT 'dim_card', 'card_status', 'accepted_values',
       (SELECT count(DISTINCT card_status) FROM dim_card
        WHERE card_status NOT IN ('active', 'frozen', 'cancelled', 'expired')))
SELECT * FROM checks
"""


def _constraint_sql() -> str:
    parts = []
    references = {("fact_transactions", fk): (dim, fk) for fk, dim in FOREIGN_KEYS.items()}
    references[("dim_merchant", "bank_key")] = ("dim_bank", "bank_key")
    references[("dim_card", "customer_key")] = ("dim_customer", "customer_key")
    for table, schema in RAW_TABLES.items():
        for field in schema.fields:
            if (table, field.name) not in NULLABLE:
                parts.append(f"SELECT '{table}', '{field.name}', 'null', count(*) FILTER (WHERE {field.name} IS NULL)"
                             f" FROM {table}")
            if isinstance(field.dataType, T.StringType):
                limit = STRING_LIMITS.get((table, field.name), 100)
                parts.append(f"SELECT '{table}', '{field.name}', 'too_long', "
                             f"count(*) FILTER (WHERE length({field.name}) > {limit}) FROM {table}")
        key = PRIMARY_KEYS[table]
        parts.append(f"SELECT '{table}', '{key}', 'repeated_key', count(*) FROM {table} WHERE {key} IN "
                     f"(SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)")
    for (child, column), (parent, pk) in references.items():
        parts.append(f"SELECT '{child}', '{column}', 'orphan', count(*) FROM {child} "
                     f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {pk} FROM {parent})")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT * FROM (\n{body}\n) AS v(table_name, column_name, violation, \"rows\") WHERE \"rows\" > 0"


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

FACT_VALIDATION_QUARANTINE_SQL = f"""
WITH v AS (
  SELECT DISTINCT f.transaction_id, f.loaded_at,
    list_sort(list_filter([
      CASE WHEN f.is_chargeback AND NOT coalesce(f.fraud_loss > 0, false) THEN 'bad_chargeback' END,
      CASE WHEN s.scheme_key IS NOT NULL AND (
             f.interchange_fee <> CAST(round(f.transaction_amount * s.interchange_rate, 2) AS DECIMAL(10,2))
          OR f.scheme_fee <> CAST(round(f.transaction_amount * 0.003, 2) AS DECIMAL(10,2))) THEN 'fee_mismatch' END,
      CASE WHEN {" OR ".join(f"f.{fk} IS NULL" for fk in FOREIGN_KEYS)} THEN 'null_key' END,
      CASE WHEN f.fraud_loss IS NULL THEN 'null_loss' END,
      CASE WHEN {" OR ".join(f"(f.{fk} IS NOT NULL AND f.{fk} NOT IN (SELECT {fk} FROM {dim}))"
                             for fk, dim in FOREIGN_KEYS.items())} THEN 'orphan_key' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM fact_transactions f LEFT JOIN dim_scheme s ON f.scheme_key = s.scheme_key)
SELECT * FROM v WHERE len(reasons) > 0
"""
