"""Expand the published schedule over the dates on which it is in effect.

A trip belongs to a service, and the calendar repeats each service on many dates. Where
possible, rows are aggregated per trip or per service before they are joined to the calendar.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, lit, try_subtract, unix_date

from railgauge.functions import bitsets
from railgauge.functions.dates import date_from_number
from railgauge.functions.lines import lacks_branch, line_id
from railgauge.operators.instants import with_scheduled_epoch
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.percentiles import build_histogram, percentile_aggregates
from railgauge.settings import DEFAULTS, DateRange, Settings

SERVICE_KEY = ["route_id", "service_id", "static_version_key"]
TRIP_KEY = ["trip_id", "static_version_key"]


def filter_calendar_by_dates(calendar: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter the calendar to ``dates``, comparing the stored integers to allow predicate pushdown."""
    date_literals = ", ".join(f"{day:%Y%m%d}" for day in sorted(dates))
    return calendar.filter(f"service_date IN ({date_literals})" if dates else "false")


def build_version_filter(calendar: DataFrame) -> Column:
    """Build a predicate matching the schedule versions referenced by the calendar.

    The few versions are inlined as literals, so files and row groups of other versions are pruned.
    """
    version_rows = calendar.select("static_version_key").distinct().collect()
    return col("static_version_key").isin([row[0] for row in version_rows])


def group_dates_by_version(
    calendar: DataFrame, dates: Collection[date], max_groups: int
) -> list[list[date]]:
    """Split ``dates`` into at most ``max_groups`` groups with similar numbers of schedule versions.

    Dates with the same latest version in effect share a group, as do dates with no version.
    """
    latest_versions = dict(
        calendar.groupBy("service_date").agg(F.max("static_version_key")).collect()
    )
    version_by_date = {
        day: latest_versions.get(int(f"{day:%Y%m%d}")) for day in sorted(dates)
    }
    version_indices = {
        version: idx
        for idx, version in enumerate(dict.fromkeys(version_by_date.values()))
    }
    groups: dict[int, list[date]] = defaultdict(list)
    for day, version in version_by_date.items():
        groups[version_indices[version] * max_groups // len(version_indices)].append(
            day
        )
    return list(groups.values())


@dataclass(frozen=True)
class Schedule:
    """The three tables that make up a versioned schedule."""

    trips: DataFrame
    calendar: DataFrame
    stop_times: DataFrame

    def in_force(self) -> Schedule:
        """Filter the schedule to the versions referenced by the calendar."""
        version_filter = build_version_filter(self.calendar)
        return Schedule(
            self.trips.filter(version_filter),
            self.calendar,
            self.stop_times.filter(version_filter),
        )

    def on(self, dates: Collection[date]) -> Schedule:
        """Return the subset of the schedule in effect on ``dates``."""
        return replace(
            self, calendar=filter_calendar_by_dates(self.calendar, dates)
        ).in_force()

    def without_repeated_calls(self) -> Schedule:
        return replace(self, stop_times=self.stop_times.distinct())


def resolve_line(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``line`` column to trips or stop events, dropping placeholders that have no line."""
    return df.filter(~lacks_branch(settings)).withColumn("line", line_id())


def get_service_days(calendar: DataFrame) -> DataFrame:
    """Return the calendar with dates parsed and with nulls and duplicates dropped."""
    return (
        calendar.select(
            date_from_number(col("service_date")).alias("service_date"), *SERVICE_KEY
        )
        .dropna()
        .distinct()
    )


def build_scheduled_roster(
    trips: DataFrame, calendar: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trips scheduled on each date, with one row per version in effect."""
    return (
        resolve_line(trips, settings)
        .distinct()
        .join(get_service_days(calendar), SERVICE_KEY)
        .select(
            "service_date", *TRIP_KEY, "line", "route_id", "direction_id", "service_id"
        )
    )


def packed_roster(
    trips: DataFrame, calendar: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each trip id's service dates as a bitset: ``trip_id, day_block, run_days``.

    This is a compact alternative to ``build_scheduled_roster``, about the size of ``trips``. It is
    materialized once, so it can be joined to any number of event DataFrames.
    """
    epoch_day = unix_date(date_from_number(col("service_date")))
    services = calendar.groupBy(
        *SERVICE_KEY, bitsets.block_index(epoch_day).alias("day_block")
    ).agg(bit_or(bitsets.bit_mask(epoch_day)).alias("run_days"))
    return broadcast_if_small(
        resolve_line(trips, settings)
        .join(services, SERVICE_KEY)
        .groupBy("trip_id", "day_block")
        .agg(bit_or("run_days").alias("run_days"))
    )


def get_dates_with_trips(schedule: Schedule) -> DataFrame:
    """Return the service dates with at least one scheduled trip, including placeholder trips."""
    return (
        get_service_days(schedule.calendar)
        .join(schedule.trips.select(SERVICE_KEY).distinct(), SERVICE_KEY, "left_semi")
        .select("service_date")
        .distinct()
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in exactly one of the two DataFrames."""
    tagged = left.withColumn("side", lit(1)).unionByName(
        right.withColumn("side", lit(2))
    )
    membership = tagged.groupBy(left.columns).agg(bit_or("side").alias("sides"))
    return membership.filter(col("sides") != 3).drop("sides")


def find_changed_dates(
    before: Schedule, after: Schedule, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dates whose roster or timetable differs between two schedule snapshots.

    Trips and stop times are compared once, without dates. Only changed services are expanded to dates.
    """
    trips = [
        resolve_line(snapshot.trips, settings).select(
            "trip_id", *SERVICE_KEY, "line", "direction_id"
        )
        for snapshot in (before, after)
    ]
    service_days = [
        get_service_days(snapshot.calendar).join(
            df.select(SERVICE_KEY).distinct(), SERVICE_KEY, "left_semi"
        )
        for snapshot, df in zip((before, after), trips, strict=True)
    ]
    retimed = trips[1].join(
        _symmetric_difference(before.stop_times, after.stop_times),
        TRIP_KEY,
        "left_semi",
    )
    changed_services = (
        _symmetric_difference(*trips)
        .unionByName(retimed)
        .select(SERVICE_KEY)
        .distinct()
    )
    return (
        _symmetric_difference(*service_days)
        .unionByName(service_days[1].join(changed_services, SERVICE_KEY, "left_semi"))
        .select("service_date")
        .distinct()
    )


def get_active_trips(schedule: Schedule, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the distinct trips scheduled on any date, with their line, for joining to stop times."""
    return broadcast_if_small(
        resolve_line(schedule.trips, settings)
        .join(schedule.calendar.select(SERVICE_KEY), SERVICE_KEY, "left_semi")
        .select("trip_id", *SERVICE_KEY, "line", "direction_id")
        .distinct()
    )


def get_service_calls(schedule: Schedule, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the stop times of active trips with their service, without deduplicating or adding dates."""
    return schedule.stop_times.join(get_active_trips(schedule, settings), TRIP_KEY)


def build_dated_timetable(
    schedule: Schedule, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every scheduled call on every service date, with its scheduled epoch time."""
    calls = (
        get_service_calls(schedule.without_repeated_calls(), settings)
        .join(get_service_days(schedule.calendar), SERVICE_KEY)
        .select(
            "service_date",
            *TRIP_KEY,
            "stop_sequence",
            "line",
            "route_id",
            "direction_id",
            "stop_id",
            "arrival_time",
        )
    )
    return with_scheduled_epoch(calls, "arrival_time", settings.time_zone)


def build_schedule_footprint(
    schedule: Schedule, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct stops scheduled on each date, by line and direction."""
    return (
        get_service_calls(schedule, settings)
        .select(*SERVICE_KEY, "line", "direction_id", "stop_id")
        .distinct()
        .join(get_service_days(schedule.calendar), SERVICE_KEY)
        .select("service_date", "line", "route_id", "direction_id", "stop_id")
        .distinct()
    )


def compute_scheduled_trip_spans(
    schedule: Schedule, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the time between each trip's earliest and latest scheduled arrival, per line and date.

    If two versions of a trip are in effect on the same date, the span covers both.
    """
    arrival_bounds = schedule.stop_times.groupBy(TRIP_KEY).agg(
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
    return (
        arrival_bounds.join(get_active_trips(schedule, settings), TRIP_KEY)
        .join(get_service_days(schedule.calendar), SERVICE_KEY)
        .groupBy("line", "service_date", "trip_id")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .withColumn("span_sec", try_subtract("last_arrival", "first_arrival"))
    )


def compute_scheduled_duration(
    schedule: Schedule, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each line's normal end-to-end duration as the maximum of its recent daily median spans.

    Diversions shorten trips, sometimes for weeks. Taking the maximum requires only one day of
    normal service among the sampled dates.
    """
    sample_range = DateRange.ending(as_of, settings.schedule_sample_days)
    spans = compute_scheduled_trip_spans(
        schedule.on(sample_range.dates()), settings
    ).dropna(subset="span_sec")
    line_day_key = ["line", "service_date"]
    return (
        build_histogram(spans, line_day_key, "span_sec")
        .groupBy(line_day_key)
        .agg(*percentile_aggregates("span_sec", {"median": 50}, counted=True))
        .groupBy("line")
        .agg(
            F.max("median").alias("scheduled_duration_sec"),
            count("*").alias("days_sampled"),
        )
    )
