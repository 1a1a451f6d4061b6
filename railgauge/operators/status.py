"""Daily service status: the disruption effect, if any, for each route and date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    length,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from railgauge.functions.alert_rules import claim
from railgauge.functions.arithmetic import rounded_percent
from railgauge.functions.clock import last_day_before, midnight
from railgauge.functions.dates import explode_date_range
from railgauge.functions.lines import alert_route
from railgauge.operators.alerts import eligible_alerts
from railgauge.operators.history import History, get_date_range
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, DateRange, Settings

ROUTE_DAY_KEY = ["route_id", "date"]


def get_tracked_routes(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per route configured for alert tracking."""
    routes = explode(lit(list(settings.alert_routes)))
    return spark.range(1, numPartitions=1).select(routes.alias("route_id"))


def build_route_date_spine(
    spark: SparkSession, period: DateRange, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a date spine with one row per tracked route and date in the period."""
    return get_tracked_routes(spark, settings).withColumn(
        "date", explode_date_range(*period)
    )


def with_overlap_dates(alerts: DataFrame, period: DateRange) -> DataFrame:
    """Filter to alerts overlapping the period and add the overlap's ``first_day`` and ``last_day``.

    Any overlap with a date counts, but an alert ending exactly at the start of a date excludes it.
    """
    starts_before_period_end = col("start") < midnight(period.last + timedelta(1))
    return (
        alerts.filter(starts_before_period_end & (col("end") > midnight(period.first)))
        .withColumns(
            {
                "first_day": greatest(col("start").cast("date"), lit(period.first)),
                "last_day": least(last_day_before(col("end")), lit(period.last)),
            }
        )
        .filter(col("first_day") <= col("last_day"))
    )


def select_top_priority_claims(
    overlapping_alerts: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Select the highest-priority ``claim`` per group and ``date``.

    Expects the output of ``with_overlap_dates``. Alerts with the same first and last day are
    aggregated before exploding to dates, so the exploded row count depends on the length of the
    period rather than the number of alerts.
    """
    return (
        overlapping_alerts.groupBy(*keys, "first_day", "last_day")
        .agg(F.min(claim(settings)).alias("claim"))
        .withColumn("date", explode_date_range(col("first_day"), col("last_day")))
        .groupBy(*keys, "date")
        .agg(F.min("claim").alias("claim"))
    )


def resolve_daily_effects(
    alerts: DataFrame, period: DateRange, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the highest-priority effect and reason per route and date with an eligible alert."""
    overlapping_alerts = with_overlap_dates(eligible_alerts(alerts, settings), period)
    return select_top_priority_claims(
        overlapping_alerts, ["route_id"], settings
    ).select(*ROUTE_DAY_KEY, "claim.effect", col("claim.header").alias("reason"))


def daily_status(
    alerts: DataFrame, period: DateRange, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the status of every tracked route and date. A null effect means normal service."""
    date_spine = build_route_date_spine(alerts.sparkSession, period, settings)
    return date_spine.join(
        resolve_daily_effects(alerts, period, settings), ROUTE_DAY_KEY, "left"
    )


def with_day_effect(
    line_days: DataFrame, alerts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the day's ``effect`` to rows that have a ``line`` and a ``service_date``."""
    line_days = checkpoint(line_days)
    status = resolve_daily_effects(alerts, get_date_range(line_days), settings).select(
        col("route_id").alias("_route"), col("date").alias("service_date"), "effect"
    )
    return (
        line_days.withColumn("_route", alert_route(col("line"), settings))
        .join(status, ["_route", "service_date"], "left")
        .select(*line_days.columns, "effect")
    )


def build_status_ranges(status: DataFrame) -> DataFrame:
    """Merge a route's consecutive days with the same effect into inclusive date ranges.

    Each range uses its longest daily reason, which is usually the most informative.
    """
    effect_window = Window.partitionBy("route_id", "effect").orderBy("date")
    reason_sort_key = struct((-length("reason")).alias("brevity"), "date", "reason")
    return (
        status.filter(col("effect").isNotNull())
        .withColumn("run", date_sub("date", row_number().over(effect_window)))
        .groupBy("route_id", "effect", "run")
        .agg(
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            count("*").cast("int").alias("days"),
            F.min(when(col("reason").isNotNull(), reason_sort_key))["reason"].alias(
                "reason"
            ),
        )
        .select("route_id", "start", "end", "days", "effect", "reason")
    )


def build_status_digest(
    ranges: DataFrame,
    settings: Settings = DEFAULTS,
    listed: int = 15,
    max_reason_chars: int = 90,
) -> DataFrame:
    """Summarize each route with its total range count and its first ``listed`` ranges.

    A route with no ranges gets one row at position 0.
    """
    route_window = Window.partitionBy("route_id")
    earliest_ranges = ranges.select(
        "route_id",
        row_number().over(route_window.orderBy("start")).alias("position"),
        count("*").over(route_window).alias("period_count"),
        "start",
        "end",
        "days",
        "effect",
        coalesce(substring("reason", 1, max_reason_chars), lit("")).alias("reason"),
    ).filter(col("position") <= listed)
    return (
        get_tracked_routes(ranges.sparkSession, settings)
        .join(earliest_ranges, "route_id", "left")
        .fillna(0, ["position", "period_count"])
    )


def clip_ranges(ranges: DataFrame, window: DateRange) -> DataFrame:
    """Clip date ranges to a window and recompute their day counts."""
    start = greatest("start", lit(window.first))
    end = least("end", lit(window.last))
    return ranges.withColumns(
        {"start": start, "end": end, "days": datediff(end, start) + 1}
    ).filter(col("days") > 0)


def expand_ranges(line_ranges: DataFrame, date_col: str) -> DataFrame:
    """Explode each line's ranges into one row per date, in the column named by ``date_col``."""
    dates = explode_date_range(col("start"), col("end")).alias(date_col)
    return line_ranges.select("line", dates, "effect", "reason")


def map_lines_to_alert_routes(history: History) -> DataFrame:
    """Map each line in the history to the route whose alerts apply to it."""
    route = alert_route(col("line"), history.settings)
    return history.daily.select("line").distinct().withColumn("route_id", route)


def build_line_status_ranges(history: History, alerts: DataFrame) -> DataFrame:
    """Build each line's disruption ranges for the last year of its history.

    Ranges are built over the full history and then clipped, so a range that starts before the
    window keeps its original reason.
    """
    ranges = build_status_ranges(
        resolve_daily_effects(alerts, history.span, history.settings)
    )
    return (
        map_lines_to_alert_routes(history)
        .join(clip_ranges(ranges, history.availability_window), "route_id")
        .drop("route_id")
    )


def compute_line_availability(history: History, alerts: DataFrame) -> DataFrame:
    """Compute each line's percentage of days with normal service over the last year."""
    window = history.availability_window
    affected_day_counts = (
        resolve_daily_effects(alerts, window, history.settings)
        .groupBy("route_id")
        .agg(count("effect").alias("affected_days"))
    )
    total_days = lit(window.days).cast("long")
    normal_days = total_days - col("affected_days")
    return (
        map_lines_to_alert_routes(history)
        .join(affected_day_counts, "route_id", "left")
        .fillna(0, ["affected_days"])
        .select(
            "line",
            total_days.alias("classifiable_days"),
            normal_days.alias("normal_days"),
            "affected_days",
            rounded_percent(normal_days, total_days).alias("availability_pct"),
        )
    )
