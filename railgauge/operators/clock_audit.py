"""Audit scheduled stop times that are skipped, repeated or shifted by a UTC offset transition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from railgauge.functions.clock import is_valid_epoch, scheduled_wall_second
from railgauge.operators.instants import resolve_wall_time
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.schedule import (
    SERVICE_KEY,
    TRIP_KEY,
    Schedule,
    build_version_filter,
    get_service_calls,
    get_service_days,
)
from railgauge.settings import DEFAULTS, Settings


def _get_constant_offset_intervals(
    calendar: DataFrame, zones: Sequence[str]
) -> DataFrame:
    """Return the start epoch and constant UTC offset interval per service day and time zone.

    The interval is empty if the transition occurs exactly at midnight.
    """
    days = get_service_days(calendar).withColumn(
        "zone", explode(lit(sorted(set(zones))))
    )
    midnight = scheduled_wall_second(col("service_date"), lit(0))
    return resolve_wall_time(days, midnight, zones).selectExpr(
        *days.columns,
        "reading.first_epoch AS begins",
        "-reading.steady_since AS calm_from",
        "if(reading.steady_since < 0, 0, reading.steady_for) AS calm_until",
    )


def audit_clock_changes(
    schedule: Schedule, zones: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return, per time zone, the calls that do not resolve to day start plus ``arrival_time``.

    A call is ``skipped`` if its local time does not exist, ``repeated`` if it is ambiguous, and
    otherwise ``shifted`` by ``shift_sec``. Transitions are rare, so the full timetable is not
    expanded: a service is joined only to dates where it extends beyond the constant-offset interval.
    """
    time = col("arrival_time")
    calls = get_service_calls(schedule, settings).filter(is_valid_epoch(time))
    bounds = calls.groupBy(SERVICE_KEY).agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    affected_services = broadcast_if_small(
        _get_constant_offset_intervals(schedule.calendar, zones)
        .join(bounds, SERVICE_KEY)
        .filter("first < calm_from OR last >= calm_until")
    )
    call_columns = [
        "zone",
        "service_date",
        *TRIP_KEY,
        "stop_sequence",
        "line",
        "arrival_time",
    ]
    candidates = (
        calls.filter(build_version_filter(affected_services))
        .join(affected_services, SERVICE_KEY)
        .filter((time < col("calm_from")) | (time >= col("calm_until")))
        .select(*call_columns, "begins")
        .distinct()
    )
    epoch = col("reading.epoch")
    shift = epoch - col("begins") - time
    kind = when(col("reading.skipped"), "skipped").when(epoch.isNull(), "repeated")
    return (
        resolve_wall_time(
            candidates, scheduled_wall_second(col("service_date"), time), zones
        )
        .select(
            *call_columns,
            kind.when(shift != 0, "shifted").alias("kind"),
            epoch.alias("scheduled_epoch"),
            shift.alias("shift_sec"),
        )
        .dropna(subset="kind")
    )
