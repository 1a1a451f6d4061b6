"""Chart data for each line: the masked delay series and the disruption calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import calendar_grid, series
from railgauge.operators.history import DelayHistory, direction_delay_series
from railgauge.operators.status import build_line_status_ranges
from railgauge.plans.inputs import (
    load_alerts,
    load_delay_history,
    load_hourly_summary,
    load_line_dates,
)
from railgauge.scratch import checkpoint
from railgauge.sources.feeds import Feeds


def _build_annotated_series(history: DelayHistory, alerts: DataFrame) -> DataFrame:
    ranges = build_line_status_ranges(history, alerts)
    return series.with_disruptions(direction_delay_series(history), ranges)


def masked_delay_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily delays, masked on days when service deviated from the published pattern."""
    annotated = _build_annotated_series(
        load_delay_history(spark, folder), load_alerts(spark, folder)
    )
    return series.mask_disrupted(annotated)


def robust_delay_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute robust bounds on daily delay for each line and direction."""
    return series.compute_robust_delay_bounds(masked_delay_series(spark, folder))


def delay_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days with outlier delays and flag whether an alert explains them."""
    annotated = _build_annotated_series(
        load_delay_history(spark, folder), load_alerts(spark, folder)
    )
    return series.find_delay_spike_days(annotated)


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each line's delays by weekday and hour, excluding masked days."""
    hourly = checkpoint(load_hourly_summary(spark, folder))
    annotated = _build_annotated_series(
        DelayHistory.of(hourly), load_alerts(spark, folder)
    )
    return series.build_weekday_hour_profile(hourly, series.mask_disrupted(annotated))


def disruption_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a one-year grid of each line's daily status, by week and weekday."""
    history = load_line_dates(spark, folder)
    ranges = build_line_status_ranges(history, load_alerts(spark, folder))
    return calendar_grid.build_disruption_calendar(history, ranges)


def calendar_month_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weeks of each line's calendar in which a new month begins."""
    return calendar_grid.build_month_markers(load_line_dates(spark, folder))


def calendar_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's disruption effects from the last year, with their display labels."""
    ranges = build_line_status_ranges(
        load_line_dates(spark, folder), load_alerts(spark, folder)
    )
    return calendar_grid.build_legend(ranges, Feeds(spark, folder).effect_labels)
