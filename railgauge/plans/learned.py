"""Queries that fit a model to the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.models.confidence import confidence_bands
from railgauge.models.day_profiles import cluster_days, day_profiles
from railgauge.models.disruption_detector import detect_disruptions
from railgauge.models.duration_cutoff import duration_cutoffs
from railgauge.models.effect_classifier import classify_effects
from railgauge.models.end_delay import end_delay_model
from railgauge.models.forecast import next_day_forecast
from railgauge.models.topics import catch_all_topics
from railgauge.plans.delays import daily_delay_trend
from railgauge.plans.inputs import load_alerts, load_delay_history, load_hourly_summary
from railgauge.plans.runs import observed_trip_times
from railgauge.plans.status import daily_status
from railgauge.sources.feeds import Feeds


def delay_confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate confidence bands for each line's headline delay.

    The bands guard against overinterpreting small differences.
    """
    return confidence_bands(daily_delay_trend(spark, folder))


def alert_duration_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a duration threshold per effect that separates short incidents from long disruptions."""
    return duration_cutoffs(load_alerts(spark, folder))


def trip_end_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model a run's end delay as a function of its start delay, per line and direction."""
    return end_delay_model(observed_trip_times(spark, folder))


def next_day_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each line's typical delay one day ahead, alongside the last month's actuals."""
    return next_day_forecast(load_delay_history(spark, folder))


def alert_effect_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the effect of each generic or held-out alert from its text."""
    return classify_effects(load_alerts(spark, folder))


def disruption_day_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Score each recent route-day for disruption using only train movement features."""
    feeds = Feeds(spark, folder)
    return detect_disruptions(
        daily_status(spark, folder), feeds.stop_events, feeds.schedule
    )


def day_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group line-days into four clusters by intraday delay profile."""
    return cluster_days(day_profiles(load_hourly_summary(spark, folder)))


def catch_all_alert_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract labeled topics from the headers of alerts with a catch-all effect."""
    return catch_all_topics(load_alerts(spark, folder))
