"""Queries on daily status, disruption ranges and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import availability, status
from railgauge.plans.inputs import load_alerts, load_line_dates
from railgauge.settings import STATUS_PERIOD
from railgauge.sources.feeds import Feeds


def daily_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-priority disruption effect and its reason for every route and day."""
    return status.daily_status(load_alerts(spark, folder), STATUS_PERIOD)


def status_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each route's consecutive days with the same effect into date ranges."""
    return status.build_status_ranges(
        status.resolve_daily_effects(load_alerts(spark, folder), STATUS_PERIOD)
    )


def line_status_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reported line's disruption ranges, clipped to the last year of data."""
    return status.build_line_status_ranges(
        load_line_dates(spark, folder), load_alerts(spark, folder)
    )


def line_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's percentage of days with normal service over the last year."""
    return status.compute_line_availability(
        load_line_dates(spark, folder), load_alerts(spark, folder)
    )


def availability_policy_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's availability across a range of alert duration and stop thresholds."""
    return availability.sweep_availability_policies(
        load_alerts(spark, folder), STATUS_PERIOD
    )


def monthly_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute availability by whole days and by elapsed time, per route and month."""
    return availability.compute_monthly_availability(
        load_alerts(spark, folder), STATUS_PERIOD
    )


def status_known_in_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Classify disruption days as announced or not, using alerts published before each day."""
    snapshots = Feeds(spark, folder).alert_snapshots
    return availability.compare_advance_and_final_status(snapshots, STATUS_PERIOD)
