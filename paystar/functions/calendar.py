"""Calendar expressions: month numbering, labels, date shifts, UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by one, so the
    previous month is ``index - 1`` and the same month a year earlier ``index - 12``."""
    return F.col(year) * 12 + F.col(month) - 1 if isinstance(year, str) else year * 12 + month - 1


def quarter_index(year: str = "year", quarter: str = "quarter") -> Column:
    """Quarters since year 0, consecutive like ``month_index``."""
    return F.col(year) * 4 + F.col(quarter) - 1


def year_month_label(year: str = "year", month: str = "month") -> Column:
    """Sortable ``YYYY-MM`` label; sorting it as text sorts months in time order."""
    return F.concat_ws("-", F.col(year).cast("string"), F.lpad(F.col(month).cast("string"), 2, "0"))


def same_day_last_year(date: Column) -> Column:
    """The same day one year earlier; 29 February maps to 28 February."""
    return F.add_months(date, -12)


def plus_years(date: Column, years: int) -> Column:
    """Calendar shift by whole years, keeping the day of month or taking the
    month's last day when it does not exist (2020-02-29 + 3 years = 2023-02-28)."""
    return F.add_months(date, 12 * years)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(date: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``date``."""
    return F.unix_date(date).cast("bigint") * F.lit(MICROS_PER_DAY)


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(date) >= 5
