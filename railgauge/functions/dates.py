"""Calendar arithmetic. Weeks start on Sunday."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    dayofweek,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    when,
)


def date_from_number(number: Column) -> Column:
    """Parse a yyyymmdd integer as a date, returning null if it is invalid."""
    text = when(number.between(10_000_101, 99_991_231), number.cast("string"))
    return concat(
        text.substr(1, 4), lit("-"), text.substr(5, 2), lit("-"), text.substr(7, 2)
    ).try_cast("date")


def weekday(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return date_sub(day, weekday(day))


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def explode_date_range(start: Column | date, end: Column | date) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if ``start > end``."""
    start, end = lit(start), lit(end)
    return explode(when(start <= end, sequence(start, end)))


def on_dates(column: str, dates: Collection[date]) -> Column:
    """Build a filter on date literals, which allows partition and row group pruning.

    Uses a SQL string because ``isin`` would make one JVM call per date.
    """
    if not dates:
        return lit(False)
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"`{column}` IN ({literals})")
