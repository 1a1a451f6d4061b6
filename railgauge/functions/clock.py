"""Conversions between local wall-clock time and UTC.

Wall-clock time is represented as seconds since 1970-01-01 00:00 local time, counting 86400
seconds per day. All functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from railgauge.functions.arithmetic import ceil_div

HOUR = 3600
DAY = 24 * HOUR
MICROS = 1_000_000

_YEAR_10000 = 253_402_300_800


def is_valid_epoch(seconds: Column) -> Column:
    """Return whether ``seconds`` is within the supported timestamp range."""
    return seconds.between(-_YEAR_10000, _YEAR_10000)


def scheduled_wall_second(service_date: Column, seconds: Column) -> Column:
    """Convert a scheduled time to wall-clock seconds. ``seconds`` since midnight may exceed a day."""
    return when(
        is_valid_epoch(seconds), unix_date(service_date).cast("long") * DAY + seconds
    )


def scheduled_hour(seconds: Column) -> Column:
    """Return the hour of day (0 to 23) of a scheduled time; 25:10 falls in hour 1."""
    return (pmod(seconds, lit(DAY)) / HOUR).cast("int")


def epoch_to_wall_second(epoch: Column, time_zone: str) -> Column:
    """Convert UTC epoch seconds to wall-clock seconds in ``time_zone``."""
    local_timestamp = from_utc_timestamp(timestamp_seconds(epoch), time_zone)
    return when(is_valid_epoch(epoch), unix_seconds(local_timestamp))


def midnight(day: Column | date) -> Column:
    """Return the start of a date as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds between two ``timestamp_ntz`` values.

    ``timestampdiff`` is unsuitable here because it converts through the session time zone.
    """
    return ((end - start).cast("decimal(19,6)") * MICROS).cast("long")


def to_wall_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock microseconds."""
    return micros_between(midnight(date(1970, 1, 1)), timestamp)


def ceil_wall_second(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock seconds, rounding up."""
    return ceil_div(to_wall_micros(timestamp), MICROS)


def micros_to_hours(micros: Column) -> Column:
    return micros / (HOUR * MICROS)


def last_day_before(end: Column) -> Column:
    """Return the last date of an interval with an exclusive ``end``."""
    return (end - expr("INTERVAL 1 MICROSECOND")).cast("date")
