"""Shared pieces of the DuckDB statements that state what queries return.

The statements are independent re-statements of each query's meaning in SQL,
used to test the Spark plans; they run on DuckDB over the same raw tables.
"""

# The current fact: per transaction the record with the latest load time.
CURRENT_FACT_CTE = """
cur AS (
  SELECT * FROM fact_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)"""


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Whole-number quotient rounded half away from zero, in exact integer
    arithmetic (DuckDB divides decimals in binary floating point)."""
    n = f"CAST({numerator} AS HUGEINT)"
    d = f"CAST({denominator} AS HUGEINT)"
    return f"(sign({n}) * ((abs({n}) * 2 + {d}) // (2 * {d})))"


def percent_sql(part: str, whole: str, result_type: str = "DECIMAL(5,2)") -> str:
    """``part * 100 / whole`` for counts, rounded to two places, exactly."""
    q = rounded_quotient_sql(f"({part}) * 10000", whole)
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS {result_type})"


def percent_of_money_sql(part: str, whole: str, result_type: str) -> str:
    """``part * 100 / whole`` for amounts with two places, NULL unless whole > 0."""
    q = rounded_quotient_sql(f"CAST(({part}) * 100 AS HUGEINT) * 10000", f"({whole}) * 100")
    return f"CASE WHEN ({whole}) > 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS {result_type}) END"


def rate_sql(part: str, whole: str) -> str:
    """Unrounded share, NULL when the part is zero."""
    return f"(CAST(nullif({part}, 0) AS DOUBLE) / CAST({whole} AS DOUBLE))"


def guarded_change_sql(current: str, base: str) -> str:
    """Relative change on a positive base, a missing current value read as 0."""
    return (f"CASE WHEN ({base}) > 0 THEN (CAST(coalesce({current}, 0) AS DOUBLE) - CAST({base} AS DOUBLE))"
            f" / CAST({base} AS DOUBLE) END")
