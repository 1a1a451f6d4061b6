"""Queries on the published schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import clock_audit, schedule
from railgauge.plans.inputs import overview_delays_in
from railgauge.sources.feeds import Feeds

# DST cases: a one-hour shift, a 30-minute shift, a transition at :45, and a two-hour shift.
_AUDITED_ZONES = (
    "America/New_York",
    "Australia/Lord_Howe",
    "Pacific/Chatham",
    "Antarctica/Troll",
)


def scheduled_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips scheduled on each date, with each trip's line."""
    feeds = Feeds(spark, folder)
    return schedule.build_scheduled_roster(feeds.trips, feeds.calendar)


def dated_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Return every scheduled stop time on every date, with a DST-aware timestamp."""
    return schedule.build_dated_timetable(Feeds(spark, folder).schedule)


def schedule_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stops served on each date, by line and direction."""
    return schedule.build_schedule_footprint(Feeds(spark, folder).schedule)


def scheduled_trip_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the scheduled end-to-end time of every trip on every date."""
    return schedule.compute_scheduled_trip_spans(Feeds(spark, folder).schedule)


def scheduled_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's typical scheduled trip time as of the latest date with delay data."""
    feeds = Feeds(spark, folder)
    as_of = overview_delays_in(spark, folder)[1].as_of
    return schedule.compute_scheduled_duration(feeds.schedule, as_of)


def clock_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stop times skipped, repeated or shifted by DST transitions in the four audited zones."""
    return clock_audit.audit_clock_changes(
        Feeds(spark, folder).schedule, _AUDITED_ZONES
    )
