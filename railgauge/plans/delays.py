"""Queries on arrival delays and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import history, punctuality
from railgauge.plans.inputs import (
    load_delays,
    load_delay_history,
    load_hourly_summary,
    load_overview_history,
)


def event_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay of each valid observed arrival."""
    return load_delays(spark, folder)


def hourly_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact median and p90 delay per date, line, direction and scheduled hour."""
    return load_hourly_summary(spark, folder)


def daily_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's typical delay per day over the last month."""
    return history.compute_daily_delay_trend(load_overview_history(spark, folder))


def direction_delay_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return one year of daily typical and tail delay for each line and direction."""
    return history.direction_delay_series(load_delay_history(spark, folder))


def delay_trend_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each line's delay over the last month."""
    return history.compute_trend_change(daily_delay_trend(spark, folder))


def rolling_line_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overview's delays and ranking as of each historical date."""
    return history.build_rolling_line_overview(load_delay_history(spark, folder))


def punctuality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up good, warn and bad arrivals by month, line and direction, with subtotals."""
    return punctuality.build_punctuality_rollup(load_delays(spark, folder))


def stop_delay_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stops by exact p90 delay over the full history."""
    return punctuality.rank_stops_by_delay(load_delays(spark, folder))
