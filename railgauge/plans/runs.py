"""Queries on individual train runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import journeys, knock_on, reconstruction, runs
from railgauge.operators.schedule import build_dated_timetable
from railgauge.plans.inputs import load_alerts, load_delays
from railgauge.sources.feeds import Feeds


def observed_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's observed duration, start delay and end delay."""
    return runs.compute_observed_trip_times(load_delays(spark, folder))


def worst_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten runs by end delay per line and month, with each day's status."""
    return runs.find_most_delayed_trips(
        observed_trip_times(spark, folder), load_alerts(spark, folder)
    )


def segment_slow_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the weekly delay gained between consecutive stops with its baseline."""
    return runs.find_slow_segments(load_delays(spark, folder))


def headway_regularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute observed headways and the expected rider wait time at each stop."""
    return runs.compute_headway_regularity(load_delays(spark, folder))


def stop_pair_ride_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute observed ride times between each pair of stops on a line, per month."""
    return journeys.compute_stop_pair_ride_times(load_delays(spark, folder))


def transfer_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and scheduled wait times for transfers between routes."""
    timetable = build_dated_timetable(Feeds(spark, folder).schedule)
    return journeys.compute_transfer_waits(load_delays(spark, folder), timetable)


def reconstructed_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed run's arrivals, imputing those missing from the feed."""
    timetable = build_dated_timetable(Feeds(spark, folder).schedule)
    return reconstruction.reconstruct_arrivals(load_delays(spark, folder), timetable)


def knock_on_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Find the origins of severe delays and measure the delay propagated from each."""
    return knock_on.compute_knock_on_delays(load_delays(spark, folder))
