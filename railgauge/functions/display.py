"""Rider-facing display values: formatted metrics and good, warn or bad ratings.

Rounding uses decimal types, rounds half away from zero, and is independent of the system locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    format_number,
    lit,
    when,
)

from railgauge.settings import Settings

MISSING_VALUE = "—"


def _concat_or_placeholder(*parts: Column | str) -> Column:
    return coalesce(
        concat(*[lit(part).cast("string") for part in parts]), lit(MISSING_VALUE)
    )


def _minutes(seconds: Column, decimals: int) -> Column:
    return F.round(seconds.cast("decimal(24,1)") / 60, decimals)


def delay_text(seconds: Column) -> Column:
    """Format a signed delay, e.g. ``+1.5 min``."""
    return _concat_or_placeholder(
        when(seconds < 0, "-").otherwise("+"), _minutes(F.abs(seconds), 1), " min"
    )


def duration_text(seconds: Column) -> Column:
    """Format a trip time, e.g. ``35 min``."""
    return _concat_or_placeholder(_minutes(seconds, 0), " min")


def percent_text(value: Column) -> Column:
    """Format a percentage, e.g. ``98.9%``."""
    return _concat_or_placeholder(value.cast("decimal(12,1)"), "%")


def count_text(count: Column) -> Column:
    """Format a count, e.g. ``12,345``."""
    return _concat_or_placeholder(format_number(count, 0))


def date_text(day: Column) -> Column:
    """Format a date, e.g. ``Mar 5, 24``."""
    return _concat_or_placeholder(date_format(day, "MMM d, yy"))


def text_or(text: Column, fallback: Column) -> Column:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return when(text != "", text).otherwise(fallback)


def delay_tone(seconds: Column, settings: Settings) -> Column:
    return (
        when(seconds.isNull(), "neutral")
        .when(seconds <= settings.on_time_sec, "good")
        .when(seconds <= settings.late_sec, "warn")
        .otherwise("bad")
    )


def availability_tone(pct: Column, settings: Settings) -> Column:
    return (
        when(pct.isNull(), "neutral")
        .when(pct >= settings.good_availability_pct, "good")
        .when(pct >= settings.fair_availability_pct, "warn")
        .otherwise("bad")
    )
