"""Data quality checks on the feeds and on the approximations used in published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.jobs.quarantine import quarantine_events
from railgauge.operators import (
    event_audits,
    feed_health,
    punctuality,
    runs,
    schedule_audits,
)
from railgauge.operators.history import build_overview_history
from railgauge.operators.schedule import build_schedule_footprint
from railgauge.operators.status import with_day_effect
from railgauge.plans.inputs import (
    load_alerts,
    load_delays,
    overview_delays_in,
    load_roster,
)
from railgauge.scratch import new_scratch_path
from railgauge.sources.feeds import Feeds


def event_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit all raw stop events as accepted for delay metrics or rejected with a reason."""
    events = Feeds(spark, folder).stop_events
    return quarantine_events(
        events, load_roster(spark, folder), new_scratch_path(spark, "quarantine")
    )


def added_trip_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much unscheduled trips would bias each line's daily median delay."""
    events = Feeds(spark, folder).stop_events
    return event_audits.compute_added_trip_impact(events, load_roster(spark, folder))


def unrostered_event_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each added-trip arrival to the nearest scheduled stop time at the same stop."""
    feeds = Feeds(spark, folder)
    return event_audits.match_unrostered_events(feeds.stop_events, feeds.schedule)


def service_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and scheduled stop visits and trips, per line and day."""
    feeds = Feeds(spark, folder)
    return event_audits.compute_service_delivery_rate(feeds.stop_events, feeds.schedule)


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which a route had scheduled service but no feed events."""
    feeds = Feeds(spark, folder)
    return feed_health.find_feed_outages(
        feeds.stop_events, feeds.source_index, feeds.schedule
    )


def repeated_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate or conflicting reports among valid arrivals, per line and day."""
    return feed_health.count_duplicate_reports(load_delays(spark, folder))


def alert_snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit all raw alert snapshots, including those dropped because of a misspelled route."""
    return feed_health.audit_snapshot_outcomes(Feeds(spark, folder).alert_snapshots)


def schedule_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity across calendar, trips and stop times per schedule version."""
    return schedule_audits.audit_integrity(Feeds(spark, folder).schedule)


def schedule_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips added, removed or changed in each schedule version."""
    feeds = Feeds(spark, folder)
    return schedule_audits.diff_versions(feeds.trips, feeds.stop_times)


def footprint_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when the schedule omitted a line's usual stops, with each day's alert effect."""
    gaps = schedule_audits.find_footprint_gaps(
        build_schedule_footprint(Feeds(spark, folder).schedule)
    )
    return with_day_effect(gaps, load_alerts(spark, folder))


def blend_error_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the published blend of hourly percentiles with exact ones, per line and month."""
    return punctuality.audit_blend_error(load_delays(spark, folder))


def trip_time_estimate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare published trip time estimates with observed end-to-end times."""
    recent_delays, windows = overview_delays_in(spark, folder)
    history = build_overview_history(recent_delays, windows)
    schedule = Feeds(spark, folder).schedule
    return runs.compare_trip_time_estimates(
        history, runs.compute_observed_trip_times(recent_delays), schedule
    )
