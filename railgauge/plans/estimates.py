"""Approximate queries that use fixed-size sketches with a small, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import sketches
from railgauge.plans.inputs import load_delays, create_store
from railgauge.sources.feeds import Feeds


def approx_window_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pooled delay percentiles for trailing windows from stored daily sketches."""
    store = create_store(spark)
    daily_sketches = sketches.build_daily_delay_sketches(load_delays(spark, folder))
    store.delay_sketches.overwrite(store.by_date(daily_sketches))
    return sketches.estimate_window_percentiles(store.delay_sketches.read())


def approx_stop_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and tail delay per stop and hour of day over the full history."""
    return sketches.estimate_stop_hour_percentiles(load_delays(spark, folder))


def approx_distinct_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct run count per stop in the raw feed, by month and overall."""
    return sketches.estimate_distinct_runs(Feeds(spark, folder).stop_events)
