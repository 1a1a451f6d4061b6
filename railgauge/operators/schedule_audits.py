"""Schedule data quality checks: referential integrity, version diffs and stop coverage gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    col,
    collect_set,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.schedule import SERVICE_KEY, TRIP_KEY, Schedule
from railgauge.scratch import checkpoint

_VERSION_COLUMN = "static_version_key"


def audit_integrity(schedule: Schedule) -> DataFrame:
    """Count each version's calendar, trip and stop time inconsistencies that would distort reports."""
    preceding_window = (
        Window.partitionBy(TRIP_KEY)
        .orderBy("stop_sequence")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trip_stats = (
        schedule.stop_times.select(*TRIP_KEY, "stop_sequence", "arrival_time")
        .distinct()
        .withColumn(
            "backward",
            col("arrival_time") < F.max("arrival_time").over(preceding_window),
        )
        .groupBy(TRIP_KEY)
        .agg(
            count_if(isnull("arrival_time")).alias("untimed"),
            bool_or("backward").alias("backward"),
        )
    )
    # Orphaned stop times (no matching trip) are grouped under a null route_id and service_id.
    service_stats = (
        schedule.trips.select("trip_id", *SERVICE_KEY)
        .distinct()
        .join(trip_stats, TRIP_KEY, "full")
        .groupBy(SERVICE_KEY)
        .agg(
            F.count("route_id").alias("trips"),
            count_if(isnull("untimed")).alias("without_stops"),
            count_if(isnull("route_id")).alias("orphans"),
            F.sum("untimed").alias("untimed"),
            count_if("backward").alias("backward"),
        )
    )
    calendar_services = (
        schedule.calendar.select(SERVICE_KEY).distinct().withColumn("dated", lit(True))
    )
    metrics = {
        "n_trips": col("trips"),
        "trips_without_stops": col("without_stops"),
        "trips_never_scheduled": when(isnull("dated"), col("trips")),
        "orphan_trip_ids": col("orphans"),
        "services_without_trips": isnull("trips").cast("long"),
        "untimed_stops": col("untimed"),
        "backward_trip_ids": col("backward"),
    }
    return (
        service_stats.join(calendar_services, SERVICE_KEY, "full")
        .groupBy(_VERSION_COLUMN)
        .agg(*[zeroifnull(F.sum(count)).alias(name) for name, count in metrics.items()])
    )


def diff_versions(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the trips added, removed or changed in each version relative to the previous one.

    Uses a window over each trip's versions instead of a self-join. Calls are collected into a
    set, so duplicate rows are removed before the shuffle.
    """
    version_window = Window.orderBy(_VERSION_COLUMN)
    versions = broadcast_if_small(
        trips.select(_VERSION_COLUMN)
        .distinct()
        .withColumn("previous_version", lag(_VERSION_COLUMN).over(version_window))
        .withColumn("next_version", lead(_VERSION_COLUMN).over(version_window))
    )
    call = struct("stop_sequence", "stop_id", "arrival_time")
    calls = stop_times.groupBy(TRIP_KEY).agg(
        sort_array(collect_set(call)).alias("calls")
    )
    trip_window = Window.partitionBy("trip_id").orderBy(_VERSION_COLUMN)

    def has_changed(value: Column) -> Column:
        return ~value.eqNullSafe(lag(value).over(trip_window))

    def build_change(
        version_col: str, previous_version_col: str, change_type: Column
    ) -> Column:
        return struct(
            col(version_col).alias(_VERSION_COLUMN),
            "trip_id",
            col(previous_version_col).alias("previous_version_key"),
            "route_id",
            change_type.alias("change"),
        )

    assignment = struct("route_id", "branch_route_id", "direction_id", "service_id")
    upsert = (
        when(
            ~lag(_VERSION_COLUMN).over(trip_window).eqNullSafe(col("previous_version")),
            "added",
        )
        .when(has_changed(col("calls.stop_id")), "stops_changed")
        .when(has_changed(col("calls.arrival_time")), "retimed")
        .when(has_changed(assignment), "reassigned")
    )
    removal = when(
        ~lead(_VERSION_COLUMN).over(trip_window).eqNullSafe(col("next_version")),
        "removed",
    )
    changes = array(
        build_change(_VERSION_COLUMN, "previous_version", upsert),
        build_change("next_version", _VERSION_COLUMN, removal),
    )
    return (
        trips.distinct()
        .join(calls, TRIP_KEY, "left")
        .join(versions, _VERSION_COLUMN)
        .select(changes.alias("entries"))
        .select(inline("entries"))
        .dropna()
    )


def find_footprint_gaps(footprint: DataFrame) -> DataFrame:
    """Return the dates on which a line's schedule omits stops that it serves on most service days."""
    served_stops = checkpoint(
        footprint.select("line", "service_date", "stop_id").distinct()
    )
    daily_stops = served_stops.groupBy("line", "service_date").agg(
        collect_set("stop_id").alias("stops")
    )
    day_counts = daily_stops.groupBy("line").agg(F.count("*").alias("days_run"))
    usual_stops = (
        served_stops.groupBy("line", "stop_id")
        .count()
        .join(day_counts, "line")
        .filter(col("count") * 2 > col("days_run"))
        .groupBy("line")
        .agg(collect_set("stop_id").alias("usual"))
    )
    missing_stops = sort_array(array_except("usual", "stops"))
    return (
        daily_stops.join(usual_stops, "line")
        .select(
            "line",
            "service_date",
            size("usual").cast("long").alias("usual_stops"),
            size(missing_stops).cast("long").alias("missing_stops"),
            array_join(missing_stops, ",").alias("missing_stop_ids"),
        )
        .filter(col("missing_stops") > 0)
    )
