"""Report datasets: the tables behind the dashboard pages and their cards.

Measures follow the dashboard's rules: rates are unrounded fractions and are
blank (NULL) when no row qualifies; attributes come from the dimension row of
the fact's own key, NULL when that key is NULL or unmatched; active cards are
counted from the card table and ignore every transaction, merchant and date
filter.  Groupings by a dimension attribute first reduce the fact to one row
per key with ``partial_measures`` and only then join the dimension.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.measures import (active_cards_count, chargeback_rate, combine_measures, fraud_rate,
                                        net_revenue, partial_measures, total_interchange)
from paystar.functions.money import money_label, percent, percent_label, percent_of_money, row_net_revenue
from paystar.operators.current import current_transactions
from paystar.operators.joins import attach, distinct_rows, restrict_to
from paystar.operators.slicing import ROLES, role_merchants, role_of, slice_star
from paystar.operators.summaries import summarize
from paystar.plans import marts, staging
from paystar.plans.sqlparts import CURRENT_FACT_CTE, percent_of_money_sql, percent_sql, rate_sql
from paystar.sources.catalog import new_database, replace_table
from paystar.sources.tables import Star, read_star

HEADLINE = ["net_revenue", "total_interchange", "fraud_rate", "chargeback_rate"]


def headline_measures(fact: DataFrame) -> DataFrame:
    """One row: net revenue, total interchange, fraud rate, chargeback rate."""
    return fact.agg(net_revenue().alias("net_revenue"), total_interchange().alias("total_interchange"),
                    fraud_rate().alias("fraud_rate"), chargeback_rate().alias("chargeback_rate"))


def active_cards(cards: DataFrame) -> DataFrame:
    """One row: cards whose status is ``active`` ignoring case."""
    return cards.agg(active_cards_count().alias("active_cards"))


def executive_kpis(fact: DataFrame, cards: DataFrame) -> DataFrame:
    """The executive page's five headline figures in one row."""
    return headline_measures(fact).withColumn("active_cards", active_cards(cards).scalar())


def _per_key(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(*partial_measures())


def _measures(grouped, names: list[str]):
    built = combine_measures()
    return grouped.agg(*[built[n].alias(n) for n in names])


def revenue_by_category(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Net revenue per business category, highest first; unmatched merchant
    keys fall in the NULL category and blank categories are left out."""
    per_key = attach(_per_key(fact, "merchant_key"), merchants, "merchant_key", ["business_category"])
    out = _measures(per_key.groupBy("business_category"), ["net_revenue"])
    return out.where(F.col("net_revenue").isNotNull()).orderBy(F.desc("net_revenue"))


def fraud_by_scheme_region(fact: DataFrame, schemes: DataFrame) -> DataFrame:
    """Fraud rate per scheme display name, so each of the five schemes gets a bar."""
    display = marts.dim_scheme(schemes)
    per_key = attach(_per_key(fact, "scheme_key"), display, "scheme_key", ["scheme_display_name"])
    out = _measures(per_key.groupBy("scheme_display_name"), ["fraud_rate"])
    return out.where(F.col("fraud_rate").isNotNull()).orderBy(F.desc("fraud_rate"))


def chargeback_trend(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Chargeback rate per ``YYYY-MM`` label, oldest first, blank months left out."""
    calendar = marts.dim_date(staging.stg_dates(dates))
    per_key = attach(_per_key(fact, "date_key"), calendar, "date_key", ["transaction_year_month"])
    out = _measures(per_key.groupBy("transaction_year_month"), ["chargeback_rate"])
    return out.where(F.col("chargeback_rate").isNotNull()).orderBy(F.asc_nulls_last("transaction_year_month"))


def merchant_detail(fact: DataFrame, merchants: DataFrame, cards: DataFrame, display_name) -> DataFrame:
    """Drill-through for the merchant with ``display_name`` (a string or a
    scalar column): its headline figures, active cards over all cards."""
    chosen = marts.dim_merchant(merchants).where(F.col("merchant_display_name") == display_name)
    rows = restrict_to(fact, chosen.select("merchant_key"), "merchant_key")
    name = F.lit(display_name) if isinstance(display_name, str) else display_name
    return (headline_measures(rows).withColumn("active_cards", active_cards(cards).scalar())
            .select(name.alias("merchant_display_name"), *HEADLINE, "active_cards"))


def measure_matrix(star: Star) -> DataFrame:
    """All transaction measures per business category and calendar month."""
    labelled = replace(star, dates=marts.dim_date(staging.stg_dates(star.dates)))
    return summarize(labelled, {"merchants": ["business_category"], "dates": ["transaction_year_month"]},
                     ["transactions", "net_revenue", "total_interchange", "fraud_rate", "chargeback_rate"])


def column_totals(fact: DataFrame) -> DataFrame:
    """Default totals of the money columns under a table visual."""
    return fact.agg(F.sum("transaction_amount").alias("total_transaction_amount"),
                    F.sum("interchange_fee").alias("total_interchange_fee"),
                    F.sum("scheme_fee").alias("total_scheme_fee"),
                    F.sum("fraud_loss").alias("total_fraud_loss"),
                    F.sum(row_net_revenue()).alias("total_net_revenue"))


def kpi_display_labels(fact: DataFrame, cards: DataFrame) -> DataFrame:
    """The executive figures as printed: ``£1,234.50``, ``2.05%``, ``133508``.

    Percentages are rounded from the exact counts, never from a binary double.
    """
    counts = fact.agg(net_revenue().alias("net"), total_interchange().alias("interchange"),
                      F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("fraud_loss") > 0).alias("fraud"),
                      F.count_if(F.col("is_chargeback")).alias("chargebacks"))
    pct = lambda part: F.when(F.col(part) > 0, percent(F.col(part), F.col("rows"), "decimal(38,2)"))
    return counts.select(
        money_label(F.col("net")).alias("net_revenue_label"),
        money_label(F.col("interchange")).alias("total_interchange_label"),
        percent_label(pct("fraud")).alias("fraud_rate_label"),
        percent_label(pct("chargebacks")).alias("chargeback_rate_label"),
        active_cards(cards).scalar().cast("string").alias("active_cards_label"),
    )


def role_kpi_board(fact: DataFrame, merchants: DataFrame, cards: DataFrame) -> DataFrame:
    """The executive board for unrestricted users ('ALL') and each regional role.

    One pass over the fact: totals per merchant key, then per role through the
    merchant's country; every role gets a row even when it has no data.
    """
    spark = fact.sparkSession
    per_key = _per_key(fact, "merchant_key")
    everyone = _measures(per_key, HEADLINE).select(F.lit("ALL").alias("role"), *HEADLINE)
    with_role = per_key.join(merchants.select("merchant_key", role_of(F.col("country")).alias("role")),
                             "merchant_key", "inner").where(F.col("role").isNotNull())
    per_role = _measures(with_role.groupBy("role"), HEADLINE)
    roles = spark.createDataFrame([(r,) for r in ROLES], "role string")
    board = everyone.unionByName(roles.join(per_role, "role", "left"))
    return board.withColumn("active_cards", active_cards(cards).scalar())


def role_reconciliation(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each role's share of merchants beside its share of net revenue; merchants
    of no role form the NULL role, so the seven rows partition everything."""
    spark = fact.sparkSession
    tagged = merchants.select("merchant_key", role_of(F.col("country")).alias("role"))
    counts = tagged.groupBy("role").agg(F.count(F.lit(1)).alias("merchant_count"))
    per_key = fact.groupBy("merchant_key").agg(F.sum(row_net_revenue()).alias("_net"))
    nets = (per_key.join(tagged, "merchant_key", "inner").groupBy("role")
            .agg(F.sum("_net").cast("decimal(22,2)").alias("net_revenue")))
    roles = spark.createDataFrame([(r,) for r in ROLES] + [(None,)], "role string")
    joined = (roles.join(counts, roles["role"].eqNullSafe(counts["role"]), "left").drop(counts["role"])
              .join(nets, roles["role"].eqNullSafe(nets["role"]), "left").drop(nets["role"]))
    all_merchants = merchants.agg(F.count(F.lit(1))).scalar()
    all_net = nets.agg(F.sum("net_revenue")).scalar()
    count = F.coalesce(F.col("merchant_count"), F.lit(0))
    net = F.coalesce(F.col("net_revenue"), F.lit(0).cast("decimal(22,2)"))
    return joined.select(
        roles["role"], count.alias("merchant_count"),
        percent(count, all_merchants).alias("merchant_share_pct"),
        net.alias("net_revenue"),
        percent_of_money(net, all_net, "decimal(24,2)").alias("revenue_share_pct"),
    )


def slice_measures(star: Star) -> DataFrame:
    """Headline measures for premium cards on weekend days.

    The weekend slice narrows the transactions first, as the planner can
    broadcast the few days; the card slice then meets one row per card.  Active
    cards count only premium cards: the card slice narrows the card measure, the
    date slice not.
    """
    premium = F.col("card_type") == F.lit("premium")
    weekends = slice_star(star, {"dates": F.col("is_weekend")})
    return (summarize(weekends, {}, HEADLINE, {"cards": premium})
            .withColumn("active_cards", active_cards(star.cards.where(premium)).scalar()))


def blocked_customer_exposure(star: Star) -> DataFrame:
    """Measures by customer block status and reason."""
    profiles = distinct_rows(star.customers.select("customer_key", "is_blocked", "block_reason"))
    return summarize(replace(star, customers=profiles), {"customers": ["is_blocked", "block_reason"]},
                     ["transactions", "total_amount", "net_revenue", "fraud_rate", "chargeback_rate"])


def card_profile_measures(star: Star) -> DataFrame:
    """Measures by card type, network and currency (amounts summed as stored)."""
    return summarize(star, {"cards": ["card_type", "card_network", "currency"]},
                     ["transactions", "total_amount", "net_revenue", "fraud_rate", "chargeback_rate"])


def issuer_bank_measures(fact: DataFrame, banks: DataFrame) -> DataFrame:
    """Measures per bank recorded on the transaction, with the bank's details."""
    per_bank = _measures(_per_key(fact, "bank_key").groupBy("bank_key"),
                         ["transactions", "total_amount", "net_revenue", "fraud_rate"])
    out = attach(per_bank, banks, "bank_key", ["bank_name", "country", "bank_type"])
    return out.select("bank_key", "bank_name", "country", "bank_type", "transactions", "total_amount",
                      "net_revenue", "fraud_rate")


def scheme_monthly_statement(fact: DataFrame, schemes: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly statement per scheme: count, volume, interchange earned, fees owed."""
    per_key = (fact.groupBy("scheme_key", "date_key")
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum("transaction_amount").alias("_amount"),
                    F.sum("interchange_fee").alias("_interchange"), F.sum("scheme_fee").alias("_fee")))
    per_key = attach(per_key, marts.dim_scheme(schemes), "scheme_key", ["scheme_display_name"], how="inner")
    per_key = attach(per_key, dates, "date_key", ["year", "month"], how="inner")
    return (per_key.groupBy("scheme_key", "year", "month", "scheme_display_name")
            .agg(F.sum("_rows").alias("transactions"),
                 F.sum("_amount").cast("decimal(20,2)").alias("total_amount"),
                 F.sum("_interchange").cast("decimal(20,2)").alias("total_interchange_fee"),
                 F.sum("_fee").cast("decimal(20,2)").alias("total_scheme_fee")))


def _merchant_net(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Net revenue per matched merchant, with name and display name."""
    per_key = fact.groupBy("merchant_key").agg(F.sum(row_net_revenue()).alias("net_revenue"))
    return attach(per_key, marts.dim_merchant(merchants), "merchant_key",
                  ["merchant_name", "merchant_display_name"], how="inner")


def _top_with_ties(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose rank by ``value`` (1 + number of strictly larger values) is at
    most ``n``; NULL values are excluded.

    Rank <= n exactly when the value reaches the n-th largest value, so the
    cut-off comes from a distributed top-n (each partition keeps n rows) and
    no window has to gather all rows in one partition.
    """
    ranked = df.where(F.col(value).isNotNull())
    cutoff = ranked.orderBy(F.desc(value)).limit(n).agg(F.min(value)).scalar()
    return ranked.where(F.col(value) >= cutoff)


def top_merchant_names(fact: DataFrame, merchants: DataFrame, n: int = 10) -> DataFrame:
    """The report's top chart: the top ``n`` merchant names by pooled net
    revenue (namesakes pooled, ties kept), shown per display name."""
    per_merchant = _merchant_net(fact, merchants)
    per_name = (per_merchant.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name")
                .agg(F.sum("net_revenue").alias("name_net")))
    kept = _top_with_ties(per_name, "name_net", n).select("merchant_name")
    shown = restrict_to(per_merchant.where(F.col("net_revenue").isNotNull()), kept, "merchant_name")
    return shown.select("merchant_display_name", "net_revenue").orderBy(F.desc("net_revenue"))


def top_merchants_by_net_revenue_key(fact: DataFrame, merchants: DataFrame, n: int = 10) -> DataFrame:
    """The intended top chart: the top ``n`` merchants ranked by key, ties kept."""
    per_merchant = _merchant_net(fact, merchants)
    return (_top_with_ties(per_merchant, "net_revenue", n)
            .select("merchant_display_name", "net_revenue").orderBy(F.desc("net_revenue")))


# --- jobs ----------------------------------------------------------------------


def _current(star: Star) -> DataFrame:
    return current_transactions(star.fact)


def _current_star(spark: SparkSession, location: str) -> Star:
    star = read_star(spark, location)
    return replace(star, fact=_current(star))


def run_executive_kpis(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return executive_kpis(_current(star), star.cards)


def run_active_cards(spark: SparkSession, location: str) -> DataFrame:
    return active_cards(read_star(spark, location).cards)


def run_revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return revenue_by_category(_current(star), star.merchants)


def run_fraud_by_scheme_region(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return fraud_by_scheme_region(_current(star), star.schemes)


def run_chargeback_trend(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return chargeback_trend(_current(star), star.dates)


def run_merchant_detail(spark: SparkSession, location: str, merchant_display_name: str | None = None,
                        merchant_key: int = 1) -> DataFrame:
    """Drill-through; without a display name, that of ``merchant_key``."""
    star = read_star(spark, location)
    name = merchant_display_name
    if name is None:
        name = (marts.dim_merchant(star.merchants).where(F.col("merchant_key") == merchant_key)
                .select("merchant_display_name").scalar())
    return merchant_detail(_current(star), star.merchants, star.cards, name)


def run_measure_matrix(spark: SparkSession, location: str) -> DataFrame:
    return measure_matrix(_current_star(spark, location))


def run_column_totals(spark: SparkSession, location: str) -> DataFrame:
    return column_totals(_current(read_star(spark, location)))


def run_kpi_display_labels(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return kpi_display_labels(_current(star), star.cards)


def run_role_kpi_board(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Stores the board in ``database``, one partition per role, and returns it."""
    star = read_star(spark, location)
    board = role_kpi_board(_current(star), star.merchants, star.cards)
    return replace_table(board, f"{database or new_database(spark)}.role_kpi_board", partition_by=["role"])


def run_role_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return role_reconciliation(_current(star), star.merchants)


def run_slice_measures(spark: SparkSession, location: str) -> DataFrame:
    return slice_measures(_current_star(spark, location))


def run_blocked_customer_exposure(spark: SparkSession, location: str) -> DataFrame:
    return blocked_customer_exposure(_current_star(spark, location))


def run_card_profile_measures(spark: SparkSession, location: str) -> DataFrame:
    return card_profile_measures(_current_star(spark, location))


def run_issuer_bank_measures(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return issuer_bank_measures(_current(star), star.banks)


def run_scheme_monthly_statement(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return scheme_monthly_statement(_current(star), star.schemes, star.dates)


def run_top_merchant_names_by_net_revenue(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return top_merchant_names(_current(star), star.merchants)


def run_top_merchants_by_net_revenue_key(spark: SparkSession, location: str) -> DataFrame:
    star = read_star(spark, location)
    return top_merchants_by_net_revenue_key(_current(star), star.merchants)


def run_role_top_merchant_names(spark: SparkSession, location: str, role: str = "Bulgaria") -> DataFrame:
    """The top chart as one regional role sees it."""
    star = read_star(spark, location)
    return top_merchant_names(_current(star), role_merchants(star.merchants, [role]))


# --- DuckDB statements stating what each dataset holds -------------------------

_NET = "sum(f.interchange_fee - f.scheme_fee - f.fraud_loss)"
_FRAUD_RATE = rate_sql("count(*) FILTER (WHERE f.fraud_loss > 0)", "count(*)")
_CHARGEBACK_RATE = rate_sql("count(*) FILTER (WHERE f.is_chargeback)", "count(*)")
_ACTIVE_CARDS = "(SELECT count(*) FILTER (WHERE lower(card_status) = 'active') FROM dim_card)"
_HEADLINE_SQL = (f"{_NET} AS net_revenue, sum(f.interchange_fee) AS total_interchange, "
                 f"{_FRAUD_RATE} AS fraud_rate, {_CHARGEBACK_RATE} AS chargeback_rate")

EXECUTIVE_KPIS_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT {_HEADLINE_SQL}, {_ACTIVE_CARDS} AS active_cards FROM cur f
"""

ACTIVE_CARDS_SQL = f"SELECT {_ACTIVE_CARDS} AS active_cards"

REVENUE_BY_CATEGORY_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT m.business_category, {_NET} AS net_revenue
FROM cur f LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key
GROUP BY 1 HAVING {_NET} IS NOT NULL
ORDER BY 2 DESC
"""

FRAUD_BY_SCHEME_REGION_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT s.scheme_name || ' (' || s.region || ')' AS scheme_display_name, {_FRAUD_RATE} AS fraud_rate
FROM cur f LEFT JOIN dim_scheme s ON f.scheme_key = s.scheme_key
GROUP BY 1 HAVING {_FRAUD_RATE} IS NOT NULL
ORDER BY 2 DESC
"""

_YEAR_MONTH = """CAST(d."year" AS VARCHAR) || '-' || lpad(CAST(d."month" AS VARCHAR), 2, '0')"""

CHARGEBACK_TREND_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT {_YEAR_MONTH} AS transaction_year_month, {_CHARGEBACK_RATE} AS chargeback_rate
FROM cur f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1 HAVING {_CHARGEBACK_RATE} IS NOT NULL
ORDER BY 1 NULLS LAST
"""

MERCHANT_DETAIL_SQL = f"""
WITH {CURRENT_FACT_CTE},
chosen AS (SELECT merchant_key, coalesce(merchant_name, '') || ' (' || CAST(merchant_key AS VARCHAR) || ')' AS name
           FROM dim_merchant WHERE merchant_key = 1)
SELECT (SELECT name FROM chosen) AS merchant_display_name, {_HEADLINE_SQL}, {_ACTIVE_CARDS} AS active_cards
FROM cur f WHERE f.merchant_key IN (SELECT merchant_key FROM chosen)
"""

MEASURE_MATRIX_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT m.business_category, {_YEAR_MONTH} AS transaction_year_month, count(*) AS transactions,
       {_NET} AS net_revenue, sum(f.interchange_fee) AS total_interchange,
       {_FRAUD_RATE} AS fraud_rate, {_CHARGEBACK_RATE} AS chargeback_rate
FROM cur f LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key
           LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2
"""

COLUMN_TOTALS_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT sum(f.transaction_amount) AS total_transaction_amount, sum(f.interchange_fee) AS total_interchange_fee,
       sum(f.scheme_fee) AS total_scheme_fee, sum(f.fraud_loss) AS total_fraud_loss, {_NET} AS total_net_revenue
FROM cur f
"""


def _money_label_sql(value: str) -> str:
    return (f"CASE WHEN round({value}, 2) < 0 THEN '-£' ELSE '£' END"
            f" || format('{{:,.2f}}', abs(round({value}, 2)))")


def _pct_label_sql(part: str) -> str:
    return f"CASE WHEN {part} > 0 THEN format('{{:.2f}}', {percent_sql(part, 'count(*)', 'DECIMAL(38,2)')}) || '%' ELSE '' END"


KPI_DISPLAY_LABELS_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT {_money_label_sql(_NET)} AS net_revenue_label,
       {_money_label_sql("sum(f.interchange_fee)")} AS total_interchange_label,
       {_pct_label_sql("count(*) FILTER (WHERE f.fraud_loss > 0)")} AS fraud_rate_label,
       {_pct_label_sql("count(*) FILTER (WHERE f.is_chargeback)")} AS chargeback_rate_label,
       CAST({_ACTIVE_CARDS} AS VARCHAR) AS active_cards_label
FROM cur f
"""

_ROLES_VALUES = ", ".join(f"('{r}')" for r in ROLES)

ROLE_KPI_BOARD_SQL = f"""
WITH {CURRENT_FACT_CTE},
roles(role) AS (VALUES {_ROLES_VALUES}),
x AS (SELECT f.*, m.country FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key)
SELECT 'ALL' AS role, {_HEADLINE_SQL}, {_ACTIVE_CARDS} AS active_cards FROM cur f
UNION ALL
SELECT r.role, sum(f.interchange_fee - f.scheme_fee - f.fraud_loss), sum(f.interchange_fee),
       {rate_sql("count(*) FILTER (WHERE f.fraud_loss > 0)", "count(f.transaction_id)")},
       {rate_sql("count(*) FILTER (WHERE f.is_chargeback)", "count(f.transaction_id)")},
       {_ACTIVE_CARDS}
FROM roles r LEFT JOIN x f ON lower(f.country) = lower(r.role)
GROUP BY r.role
"""

_ROLE_CASE = "CASE " + " ".join(f"WHEN lower(country) = '{r.lower()}' THEN '{r}'" for r in ROLES) + " END"

ROLE_RECONCILIATION_SQL = f"""
WITH {CURRENT_FACT_CTE},
roles(role) AS (VALUES {_ROLES_VALUES}, (NULL)),
tagged AS (SELECT merchant_key, {_ROLE_CASE} AS role FROM dim_merchant),
counts AS (SELECT role, count(*) AS merchant_count FROM tagged GROUP BY role),
nets AS (SELECT t.role, {_NET} AS net FROM cur f JOIN tagged t ON f.merchant_key = t.merchant_key GROUP BY t.role),
total AS (SELECT sum(net) AS total_net FROM nets)
SELECT r.role, coalesce(c.merchant_count, 0) AS merchant_count,
       {percent_sql("coalesce(c.merchant_count, 0)", "(SELECT count(*) FROM dim_merchant)")} AS merchant_share_pct,
       CAST(coalesce(n.net, 0) AS DECIMAL(22,2)) AS net_revenue,
       {percent_of_money_sql("coalesce(n.net, 0)", "(SELECT total_net FROM total)", "DECIMAL(24,2)")}
         AS revenue_share_pct
FROM roles r LEFT JOIN counts c ON r.role IS NOT DISTINCT FROM c.role
             LEFT JOIN nets n ON r.role IS NOT DISTINCT FROM n.role
"""

SLICE_MEASURES_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT {_HEADLINE_SQL},
       (SELECT count(*) FILTER (WHERE lower(card_status) = 'active') FROM dim_card WHERE card_type = 'premium')
         AS active_cards
FROM cur f
WHERE f.card_key IN (SELECT card_key FROM dim_card WHERE card_type = 'premium')
  AND f.date_key IN (SELECT date_key FROM dim_date WHERE is_weekend)
"""

_PROFILE_MEASURES = (f"count(*) AS transactions, sum(f.transaction_amount) AS total_amount, {_NET} AS net_revenue, "
                     f"{_FRAUD_RATE} AS fraud_rate")

BLOCKED_CUSTOMER_EXPOSURE_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT c.is_blocked, c.block_reason, {_PROFILE_MEASURES}, {_CHARGEBACK_RATE} AS chargeback_rate
FROM cur f LEFT JOIN (SELECT DISTINCT customer_key, is_blocked, block_reason FROM dim_customer) c
     ON f.customer_key = c.customer_key
GROUP BY 1, 2
"""

CARD_PROFILE_MEASURES_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT k.card_type, k.card_network, k.currency, {_PROFILE_MEASURES}, {_CHARGEBACK_RATE} AS chargeback_rate
FROM cur f LEFT JOIN dim_card k ON f.card_key = k.card_key
GROUP BY 1, 2, 3
"""

ISSUER_BANK_MEASURES_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT f.bank_key, b.bank_name, b.country, b.bank_type, {_PROFILE_MEASURES}
FROM cur f LEFT JOIN dim_bank b ON f.bank_key = b.bank_key
GROUP BY 1, 2, 3, 4
"""

SCHEME_MONTHLY_STATEMENT_SQL = f"""
WITH {CURRENT_FACT_CTE}
SELECT f.scheme_key, d."year", d."month", s.scheme_name || ' (' || s.region || ')' AS scheme_display_name,
       count(*) AS transactions, sum(f.transaction_amount) AS total_amount,
       sum(f.interchange_fee) AS total_interchange_fee, sum(f.scheme_fee) AS total_scheme_fee
FROM cur f JOIN dim_scheme s ON f.scheme_key = s.scheme_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY ALL
"""


def _top_names_sql(merchant_filter: str) -> str:
    return f"""
WITH {CURRENT_FACT_CTE},
per_merchant AS (
  SELECT m.merchant_key, m.merchant_name,
         coalesce(m.merchant_name, '') || ' (' || CAST(m.merchant_key AS VARCHAR) || ')' AS merchant_display_name,
         {_NET} AS net_revenue
  FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  WHERE {merchant_filter}
  GROUP BY ALL),
per_name AS (
  SELECT merchant_name, sum(net_revenue) AS net FROM per_merchant
  WHERE merchant_name IS NOT NULL GROUP BY 1 HAVING sum(net_revenue) IS NOT NULL),
ranked AS (SELECT merchant_name, rank() OVER (ORDER BY net DESC) AS rk FROM per_name)
SELECT merchant_display_name, net_revenue FROM per_merchant
WHERE net_revenue IS NOT NULL AND merchant_name IN (SELECT merchant_name FROM ranked WHERE rk <= 10)
ORDER BY net_revenue DESC
"""


TOP_MERCHANT_NAMES_BY_NET_REVENUE_SQL = _top_names_sql("true")
ROLE_TOP_MERCHANT_NAMES_SQL = _top_names_sql("lower(m.country) = lower('Bulgaria')")

TOP_MERCHANTS_BY_NET_REVENUE_KEY_SQL = f"""
WITH {CURRENT_FACT_CTE},
per_merchant AS (
  SELECT coalesce(m.merchant_name, '') || ' (' || CAST(m.merchant_key AS VARCHAR) || ')' AS merchant_display_name,
         {_NET} AS net_revenue
  FROM cur f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  GROUP BY m.merchant_key, m.merchant_name HAVING {_NET} IS NOT NULL),
ranked AS (SELECT *, rank() OVER (ORDER BY net_revenue DESC) AS rk FROM per_merchant)
SELECT merchant_display_name, net_revenue FROM ranked WHERE rk <= 10 ORDER BY net_revenue DESC
"""
