"""Money, percentage and rate expressions with exact decimal arithmetic.

Rounding is half away from zero, as SQL's ``ROUND`` on decimals does.  Counts
enter decimal arithmetic as ``decimal(20,0)`` so an 11-digit count never
overflows a narrow decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_DECIMAL = "decimal(20,0)"


def row_net_revenue() -> Column:
    """Net revenue of one transaction: interchange income less scheme fee and
    fraud loss.  NULL when any operand is NULL; negative values are kept."""
    return F.col("interchange_fee") - F.col("scheme_fee") - F.col("fraud_loss")


def is_fraud() -> Column:
    """A transaction is fraud when it lost money; a NULL loss is not fraud."""
    return F.coalesce(F.col("fraud_loss") > 0, F.lit(False))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole
    number, for whole-number operands and a positive denominator.

    Exact at any size: the quotient is taken of an exactly divisible
    difference, so no intermediate decimal place is ever rounded.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    top = F.abs(n) * 2 + d
    bottom = d * 2
    whole = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    return F.when(n < 0, -whole).otherwise(whole)


def percent(part: Column, whole: Column, result_type: str = "decimal(5,2)") -> Column:
    """``part * 100 / whole`` for counts, rounded half away from zero to two places."""
    hundredths = rounded_quotient(part.cast("decimal(38,0)") * 10000, whole)
    return (hundredths / F.lit(100)).cast(result_type)


def percent_of_money(part: Column, whole: Column, result_type: str) -> Column:
    """``part * 100 / whole`` for money amounts (two decimal places), rounded
    half away from zero to two places; NULL unless ``whole`` is positive."""
    part_cents = (part * 100).cast("decimal(38,0)")
    whole_cents = (whole * 100).cast("decimal(38,0)")
    hundredths = rounded_quotient(part_cents * 10000, whole_cents)
    return F.when(whole > 0, (hundredths / F.lit(100)).cast(result_type))


def rate(part: Column, whole: Column) -> Column:
    """Unrounded share ``part / whole`` as a double; NULL (blank) when the part
    is zero or the whole is empty, as a report measure shows it."""
    return F.try_divide(F.nullif(part, F.lit(0)).cast("double"), whole.cast("double"))


def guarded_change(current: Column, base: Column) -> Column:
    """Relative change ``(current - base) / base`` as a double, only on a
    positive base; a missing current value counts as zero."""
    cur = F.coalesce(current, F.lit(0)).cast("double")
    return F.when(base > 0, (cur - base.cast("double")) / base.cast("double"))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true; NULL (blank) when there is none."""
    return F.nullif(F.count_if(condition), F.lit(0))


def money_label(value: Column) -> Column:
    """Pound label: ``£1,234.50``, ``-£1,234.50``, ``£0.00``.

    The value is rounded half away from zero first; ``format_number`` then only
    groups digits, so its own rounding never applies.
    """
    rounded = F.round(value, 2)
    digits = F.format_number(F.abs(rounded), 2)
    return F.when(rounded.isNull(), F.lit(None)).when(
        rounded < 0, F.concat(F.lit("-£"), digits)).otherwise(F.concat(F.lit("£"), digits))


def percent_label(pct: Column) -> Column:
    """Percentage label with two places, e.g. ``2.05%``, from a percentage
    already rounded to two places; empty text for NULL (a blank measure)."""
    return F.coalesce(F.concat(F.format_number(pct, 2), F.lit("%")), F.lit(""))
