"""Time intelligence on the calendar: period totals, previous periods,
prior-year periods and to-date running totals.

The fact is first reduced to one row per (group, day) and then to the grain
asked for; only then is it laid on the calendar and shifted, so windows and
self-joins run over calendar-sized data, never over transaction rows.
"Previous" always means the previous calendar period, never the previous row
that has data: an empty month is a real month with a NULL total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.calendar import month_index, quarter_index, same_day_last_year
from paystar.functions.money import row_net_revenue

GRAINS = ("day", "month", "quarter", "year")


def calendar_days(dates: DataFrame) -> DataFrame:
    """One row per calendar day with its month and quarter numbers."""
    return dates.select("date_key", "date", "year", "quarter", "month", "day",
                        month_index().alias("month_index"), quarter_index().alias("quarter_index"))


def calendar_periods(dates: DataFrame, grain: str) -> DataFrame:
    """The distinct periods of the calendar at ``grain`` with an index that
    grows by one from one period to the next."""
    days = calendar_days(dates)
    if grain == "day":
        return days.select("date", "year", "quarter", "month", F.unix_date("date").alias("period_index"))
    if grain == "month":
        return days.select("year", "quarter", "month", F.col("month_index").alias("period_index")).distinct()
    if grain == "quarter":
        return days.select("year", "quarter", F.col("quarter_index").alias("period_index")).distinct()
    if grain == "year":
        return days.select("year", F.col("year").alias("period_index")).distinct()
    raise ValueError(f"grain must be one of {GRAINS}")


def _period_index(grain: str) -> Column:
    return {"day": F.unix_date("date"), "month": F.col("month_index"),
            "quarter": F.col("quarter_index"), "year": F.col("year")}[grain]


def period_totals(fact: DataFrame, dates: DataFrame, grain: str, by: Sequence[str] = (),
                  value: Column | None = None, name: str = "net_revenue") -> DataFrame:
    """Per (``by``, period) with rows: the sum of ``value`` (row-level net
    revenue by default; rows with a NULL loss add nothing, and a period whose
    rows all lack a value has a NULL total).  Rows must match a calendar day."""
    value = row_net_revenue() if value is None else value
    per_day = (fact.where(F.col("date_key").isNotNull())
               .groupBy(*by, "date_key").agg(F.sum(value).alias("_v")))
    days = calendar_days(dates)
    per_day = per_day.join(days, "date_key", "inner")
    return (per_day.groupBy(*by, _period_index(grain).alias("period_index"))
            .agg(F.sum("_v").cast("decimal(22,2)").alias(name)))


def on_calendar(totals: DataFrame, dates: DataFrame, grain: str, groups: DataFrame | None = None,
                by: Sequence[str] = (), name: str = "net_revenue") -> DataFrame:
    """Every calendar period (for every group of ``groups``) with its total,
    NULL where nothing was recorded.

    The group × period grid is generated per group from the calendar's first
    and last index and then narrowed to real calendar periods, so no join
    multiplies rows beyond the grid the result itself has.
    """
    periods = calendar_periods(dates, grain)
    if not by:
        grid = periods
    else:
        first = periods.agg(F.min("period_index")).scalar()
        last = periods.agg(F.max("period_index")).scalar()
        spans = groups.select(*by).distinct().select(*by, F.explode(F.sequence(first, last)).alias("period_index"))
        grid = spans.join(periods, "period_index", "inner")
    return _matched(grid, totals, by, name)


def _matched(grid: DataFrame, values: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` of the same group and period; NULL is a group like any other."""
    renamed = values.select(*[F.col(c).alias(f"_{c}") for c in [*by, "period_index"]], name)
    same = F.col("period_index") == F.col("_period_index")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return grid.join(renamed, same, "left").select(*grid.columns, name)


def shifted(grid: DataFrame, by: Sequence[str], offset: int, source: str, target: str) -> DataFrame:
    """Add ``target`` = the value of ``source`` ``offset`` periods earlier
    (NULL when that period has no value or lies before the calendar)."""
    earlier = grid.select(*by, (F.col("period_index") + offset).alias("period_index"),
                          F.col(source).alias(target))
    return _matched(grid, earlier, by, target)


def same_day_last_year_values(daily: DataFrame, by: Sequence[str], source: str, target: str) -> DataFrame:
    """Add ``target`` = ``source`` on the same day a year earlier; 29 February
    looks back to 28 February."""
    earlier = daily.select(*by, F.col("date").alias("_earlier"), F.col(source).alias(target))
    joined = daily.join(earlier, [*[daily[c].eqNullSafe(earlier[c]) for c in by],
                                  same_day_last_year(daily["date"]) == earlier["_earlier"]], "left")
    return joined.select(*[daily[c] for c in daily.columns], earlier[target])


def to_date_total(daily: DataFrame, by: Sequence[str], restart: Sequence[str], order: str,
                  source: str, target: str) -> DataFrame:
    """Running total of ``source`` that restarts whenever ``restart`` changes
    (for example each month for month-to-date); NULL until a value occurs."""
    window = (Window.partitionBy(*by, *restart).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn(target, F.sum(source).over(window).cast("decimal(22,2)"))
