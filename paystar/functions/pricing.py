"""The fee rules of the rate card."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme fee: the processor pays the card scheme 0.3% of the amount.
SCHEME_FEE_RATE = Decimal("0.003")


def expected_interchange_fee(amount: Column, interchange_rate: Column) -> Column:
    """Amount times the scheme's interchange rate, exact, rounded half away
    from zero to cents."""
    return F.round(amount * interchange_rate, 2).cast("decimal(10,2)")


def expected_scheme_fee(amount: Column) -> Column:
    """Amount times the scheme-fee rate, exact, rounded half away from zero to cents."""
    return F.round(amount * F.lit(SCHEME_FEE_RATE), 2).cast("decimal(10,2)")
