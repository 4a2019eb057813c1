"""Report measures: named aggregates evaluated under any grouping and slice.

Rates are unrounded fractions from 0 to 1 and are NULL (blank) when no row
qualifies, as a dashboard card shows them.  Every measure here is
decomposable, so it can be computed per key first and combined later
(``partial_measures`` / ``combine_measures``) without changing the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.functions.money import count_where, rate, row_net_revenue


def net_revenue() -> Column:
    """Sum of row-level net revenue; rows with a NULL fraud loss add nothing."""
    return F.sum(row_net_revenue())


def total_interchange() -> Column:
    return F.sum("interchange_fee")


def fraud_rate() -> Column:
    """Fraud rows (``fraud_loss > 0``) over all rows."""
    return rate(count_where(F.col("fraud_loss") > 0), F.count(F.lit(1)))


def chargeback_rate() -> Column:
    """Disputed rows over all rows."""
    return rate(count_where(F.col("is_chargeback")), F.count(F.lit(1)))


def partial_measures() -> list[Column]:
    """Per-group building blocks of the headline measures."""
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.sum(row_net_revenue()).alias("_net"),
        F.sum("interchange_fee").alias("_interchange"),
        F.sum("transaction_amount").alias("_amount"),
        F.count_if(F.col("fraud_loss") > 0).alias("_fraud"),
        F.count_if(F.col("is_chargeback")).alias("_chargebacks"),
    ]


def combine_measures() -> dict[str, Column]:
    """Headline measures from ``partial_measures`` columns, summed over groups.

    Sums of ``decimal(22,2)`` partials are cast back to the precision a direct
    sum over rows has, so both routes give the same type.
    """
    rows = F.sum("_rows")
    return {
        "transactions": rows,
        "net_revenue": F.sum("_net").cast("decimal(22,2)"),
        "total_interchange": F.sum("_interchange").cast("decimal(20,2)"),
        "total_amount": F.sum("_amount").cast("decimal(20,2)"),
        "fraud_rate": rate(F.sum("_fraud"), rows),
        "chargeback_rate": rate(F.sum("_chargebacks"), rows),
        "fraud_count": F.sum("_fraud"),
        "fraud_transactions": F.nullif(F.sum("_fraud"), F.lit(0)),
        "chargeback_count": F.sum("_chargebacks"),
    }


def active_cards_count() -> Column:
    """Cards whose status is ``active`` ignoring case; white space counts."""
    return F.count_if(F.lower(F.col("card_status")) == F.lit("active"))
