"""Detect feed quality issues that silently bias the published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    unix_date,
    when,
)

from railgauge.functions.arithmetic import floor_div
from railgauge.functions.clock import HOUR, midnight, epoch_to_wall_second
from railgauge.operators.history import get_date_range
from railgauge.operators.schedule import (
    SERVICE_KEY,
    Schedule,
    get_service_calls,
    get_service_days,
)
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings


def audit_snapshot_outcomes(
    snapshots: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count alert snapshots by route and outcome: kept, or the first rejection reason.

    Routes must match exactly, so an alert with extra spaces or the wrong case in its route is
    dropped, which inflates availability. Such rows are counted under their canonical route.
    """
    route = col("route_id")
    cleaned = lower(trim(route))
    canonical = coalesce(
        *[when(cleaned == name.lower(), name) for name in settings.alert_routes]
    )
    outcome = (
        when(route.isNull(), "missing_route")
        .when(isnull("meant"), "other_route")
        .when(route != col("meant"), "misspelt_route")
        .when(isnull("start"), "missing_start")
        .when(col("start") < midnight(settings.alerts_since), "too_old")
        .otherwise("kept")
    )
    return (
        snapshots.withColumn("meant", canonical)
        .groupBy(col("meant").alias("tracked_route"), outcome.alias("outcome"))
        .agg(count("*").alias("snapshots"), count_distinct("id").alias("alert_ids"))
    )


def count_duplicate_reports(delays: DataFrame) -> DataFrame:
    """Count duplicate arrival reports for the same call, per line and day.

    Percentiles include every report, so trains with duplicates are overweighted. Reports without
    a stop sequence cannot be matched and are counted separately, so that ``calls``,
    ``extra_reports`` and ``unsequenced_reports`` sum to ``arrivals``.
    """
    has_sequence = isnotnull("stop_sequence")
    reports = col("reports")
    spread = when(has_sequence, F.max("stop_timestamp") - F.min("stop_timestamp"))
    return (
        delays.groupBy("service_date", "line", "trip_id", "stop_sequence")
        .agg(count("*").alias("reports"), spread.alias("spread"))
        .groupBy("service_date", "line")
        .agg(
            F.sum(reports).alias("arrivals"),
            count_if(has_sequence).alias("calls"),
            F.sum(when(has_sequence, reports - 1).otherwise(0)).alias("extra_reports"),
            F.sum(when(has_sequence, 0).otherwise(reports)).alias(
                "unsequenced_reports"
            ),
            count_if(col("spread") > 0).alias("conflicting_calls"),
            F.max("spread").alias("max_conflict_sec"),
        )
    )


def find_feed_outages(
    events: DataFrame,
    index: DataFrame,
    schedule: Schedule,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find consecutive scheduled hours with no reported trains, per route and service day.

    These hours are absent from the summaries, so a suspended line's metrics do not degrade. An
    hour counts as observed if it contains the actual or scheduled time of a reported arrival.
    Hours are relative to midnight on the service date and can exceed 23. The date range spans
    both the events and the index, so ongoing outages are also detected.
    """
    route_day_key = ["route_id", "service_date"]
    day_start = unix_date("service_date") * 24
    scheduled_hour = day_start + floor_div(col("scheduled_arrival_time"), HOUR)
    actual_hour = floor_div(
        epoch_to_wall_second(col("stop_timestamp"), settings.time_zone), HOUR
    )
    hours = when(isnotnull("stop_timestamp"), array(scheduled_hour, actual_hour))
    reported = checkpoint(
        events.select(
            *route_day_key, explode_outer(hours).alias("wall_hour")
        ).distinct()
    )
    date_range = get_date_range(
        reported.select("service_date").union(index.select("service_date"))
    )
    observed_hours = reported.select(
        "route_id", "wall_hour", lit(True).alias("heard")
    ).distinct()
    expected_hours = (
        get_service_calls(schedule, settings)
        .select(*SERVICE_KEY, floor_div(col("arrival_time"), HOUR).alias("hour"))
        .dropna()
        .distinct()
        .join(get_service_days(schedule.calendar), SERVICE_KEY)
        .filter(col("service_date").between(*date_range))
        .select(*route_day_key, "hour", (day_start + col("hour")).alias("wall_hour"))
        .distinct()
    )
    gap_id = count("heard").over(Window.partitionBy(route_day_key).orderBy("hour"))
    return (
        expected_hours.join(observed_hours, ["route_id", "wall_hour"], "left")
        .withColumn("stretch", gap_id)
        .filter(isnull("heard"))
        .groupBy(*route_day_key, "stretch")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("scheduled_hours"),
        )
        .drop("stretch")
    )
