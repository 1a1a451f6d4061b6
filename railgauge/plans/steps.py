"""Individual pipeline steps, for tracing a published metric back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railgauge.functions.dates import explode_date_range
from railgauge.functions.lines import is_reported_line
from railgauge.operators import alerts, calendar_grid, delays, history, schedule, status
from railgauge.plans.inputs import (
    load_alerts,
    load_hourly_summary,
    load_line_dates,
    create_store,
    overview_delays_in,
    load_overview_history,
    load_roster,
)
from railgauge.plans.status import line_status_ranges
from railgauge.settings import DEFAULTS
from railgauge.sources.feeds import Feeds


def scan_stop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ingestible stop events: those whose service date has a URL in the source index."""
    feeds = Feeds(spark, folder)
    index_rows = (
        feeds.source_index.select("service_date", "file_url").dropna().collect()
    )
    return feeds.event_source.read(dict(index_rows))


def scan_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Read stop times for schedule versions that are active on at least one date."""
    return Feeds(spark, folder).schedule.in_force().stop_times


def scan_alert_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read alert snapshots for the tracked routes and dates, using the short column names."""
    return alerts.tracked_snapshots(Feeds(spark, folder).alert_snapshots)


def complete_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that have both an observed and a scheduled time."""
    return Feeds(spark, folder).stop_events.filter(delays.is_complete())


def rostered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete events whose trip was scheduled on their service date."""
    return delays.filter_rostered(
        complete_events(spark, folder), load_roster(spark, folder)
    )


def resolve_line(spark: SparkSession, folder: str) -> DataFrame:
    """Add the line to each rostered event, dropping events that have none."""
    return schedule.resolve_line(rostered_events(spark, folder))


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Add the scheduled timestamp and delay to each event on a line, keeping outliers."""
    return delays.with_arrival_delay(resolve_line(spark, folder))


def plausible_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return events on a line whose delay is within the plausible range."""
    return arrival_delay(spark, folder).filter(
        delays.is_plausible(col(delays.DELAY_COLUMN), DEFAULTS)
    )


def union_delay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly summaries by date and read them back as one table, as the reports do."""
    store = create_store(spark)
    store.delay_summary.overwrite(store.by_date(load_hourly_summary(spark, folder)))
    return store.delay_summary.read()


def drop_unbranched_history(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the hourly summaries to reported lines."""
    return load_hourly_summary(spark, folder).filter(is_reported_line(DEFAULTS))


def trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly summaries in the overview's trailing window."""
    recent_df, _ = overview_delays_in(spark, folder)
    return delays.hourly_delay_summary(recent_df.filter(is_reported_line(DEFAULTS)))


def weighted_delay_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's weighted delay over the last month."""
    return history.compute_recent_delay(load_overview_history(spark, folder))


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last date on each line's charts."""
    return calendar_grid.get_series_date_range(load_line_dates(spark, folder))


def eligible_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert occurrences eligible to set a day's status."""
    return alerts.eligible_alerts(load_alerts(spark, folder))


def alert_day_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per eligible alert and overlapping history date, before ranking alerts."""
    _, windows = overview_delays_in(spark, folder)
    date_col = explode_date_range(col("first_day"), col("last_day")).alias("date")
    overlap_df = status.with_overlap_dates(eligible_alerts(spark, folder), windows.span)
    return overlap_df.select(date_col, *alerts.OCCURRENCE_KEY, "end", "effect")


def line_alert_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Map each line with delay data to the route whose alerts apply to it."""
    return status.map_lines_to_alert_routes(load_line_dates(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Build the status date spine: one row per line and date across the full history."""
    line_dates = load_line_dates(spark, folder)
    return status.map_lines_to_alert_routes(line_dates).withColumn(
        "date", explode_date_range(*line_dates.span)
    )


def expand_status_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's disrupted days in the last year, with their period's effect and reason."""
    return status.expand_ranges(line_status_ranges(spark, folder), "date")
