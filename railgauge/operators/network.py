"""Graph analysis of the schedule: connected components, shortest paths and earliest arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    inline,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    try_subtract,
    when,
)

from railgauge.functions.clock import HOUR
from railgauge.operators.components import with_components
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.schedule import (
    SERVICE_KEY,
    TRIP_KEY,
    Schedule,
    get_active_trips,
    get_service_calls,
    get_service_days,
)
from railgauge.scratch import checkpoint, stage
from railgauge.settings import DEFAULTS, Settings

_VERSION_STOP_KEY = ["static_version_key", "stop_id"]
_LEGS_PER_CHECKPOINT = 4


def find_daily_network_components(
    schedule: Schedule, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the connected components of each day's scheduled network.

    Each stop on a trip gets an edge to the trip's lowest stop ID, which connects them without
    generating all pairs. Edges are deduplicated per service before being joined to dates, so the
    graph scales with the size of the network rather than the number of trips.
    """
    anchors = schedule.stop_times.groupBy(TRIP_KEY).agg(
        F.min("stop_id").alias("anchor")
    )
    anchored_trips = broadcast_if_small(
        anchors.join(get_active_trips(schedule, settings), TRIP_KEY)
    )
    edges = checkpoint(
        schedule.stop_times.join(anchored_trips, TRIP_KEY)
        .select(*SERVICE_KEY, "line", "stop_id", "anchor")
        .distinct()
        .join(get_service_days(schedule.calendar), SERVICE_KEY)
        .select("service_date", "line", "stop_id", "anchor")
    ).withColumns(
        {
            "node": concat_ws(" ", "service_date", "stop_id"),
            "neighbour": concat_ws(" ", "service_date", "anchor"),
        }
    )
    size_window = Window.partitionBy("service_date").orderBy(
        desc("n_stops"), "island_id"
    )
    return (
        with_components(edges, edges.select("node", "neighbour"))
        .groupBy("service_date", "component")
        .agg(
            F.min("stop_id").alias("island_id"),
            count_distinct("stop_id").alias("n_stops"),
            count_distinct("line").alias("n_lines"),
        )
        .drop("component")
        .withColumn("is_main", row_number().over(size_window) == 1)
    )


def find_busiest_stop(stop_times: DataFrame) -> str | None:
    """Return the stop with the most scheduled calls across all versions (the main interchange)."""
    call_counts = stop_times.distinct().groupBy("stop_id").count()
    busiest = call_counts.orderBy(desc("count"), "stop_id").first()
    return busiest.stop_id if busiest else None


def find_fastest_legs(stop_times: DataFrame) -> DataFrame:
    """Return the minimum scheduled time between each pair of consecutive stops, per version."""
    trip_window = Window.partitionBy(TRIP_KEY).orderBy("stop_sequence")
    return (
        stop_times.filter(col("arrival_time").isNotNull())
        .distinct()
        .select(
            *_VERSION_STOP_KEY,
            lead("stop_id").over(trip_window).alias("next_stop_id"),
            try_subtract(lead("arrival_time").over(trip_window), "arrival_time").alias(
                "sec"
            ),
        )
        .filter(col("sec") >= 0)
        .groupBy(*_VERSION_STOP_KEY, "next_stop_id")
        .agg(F.min("sec").alias("leg_sec"))
    )


def _relax_legs(paths: DataFrame, legs: DataFrame) -> DataFrame:
    """Relax the edges from stops improved in the last iteration. Ties keep the existing path."""
    candidates = array(
        struct("stop_id", "ride_sec", "legs", lit(False).alias("improved")),
        struct(
            col("next_stop_id").alias("stop_id"),
            (col("ride_sec") + col("leg_sec")).alias("ride_sec"),
            (col("legs") + 1).alias("legs"),
            "improved",
        ),
    )
    return (
        paths.join(
            legs.withColumn("improved", lit(True)),
            [*_VERSION_STOP_KEY, "improved"],
            "left",
        )
        .select("static_version_key", inline(candidates))
        .filter(col("stop_id").isNotNull())
        .groupBy(_VERSION_STOP_KEY)
        .agg(F.min(struct("ride_sec", "legs", "improved")).alias("ride"))
        .select(*_VERSION_STOP_KEY, "ride.*")
    )


def compute_shortest_ride_times(stop_times: DataFrame, origin: str | None) -> DataFrame:
    """Compute the shortest ride time from the origin to each reachable stop.

    Runs Bellman-Ford on all versions at once until convergence, breaking ties by fewest legs. It
    uses distinct legs, so after one scan of the stop times the cost is independent of trip count.
    """
    legs = broadcast_if_small(find_fastest_legs(stop_times))
    paths = checkpoint(
        stop_times.filter(col("stop_id") == origin)
        .select(_VERSION_STOP_KEY)
        .distinct()
        .withColumns(
            {"ride_sec": lit(0).cast("long"), "legs": lit(0), "improved": lit(True)}
        )
    )
    while not paths.filter("improved").isEmpty():
        for _ in range(_LEGS_PER_CHECKPOINT):
            paths = _relax_legs(paths, legs)
        paths = checkpoint(paths)
    return paths.drop("improved")


def _map_dates_to_timetables(calendar: DataFrame) -> DataFrame:
    """Map each date to its ``services`` and ``timetable`` (first date with the same services)."""
    return (
        get_service_days(calendar)
        .groupBy("service_date")
        .agg(sort_array(collect_list(struct(*SERVICE_KEY))).alias("services"))
        .withColumn(
            "timetable", F.min("service_date").over(Window.partitionBy("services"))
        )
    )


def _find_boardable_trips(
    arrivals: DataFrame, timetables: DataFrame, calls: DataFrame
) -> DataFrame:
    """Find trips that can be boarded at a stop whose arrival just improved in their timetables."""
    ready_times = (
        arrivals.filter("improved")
        .join(timetables.select("timetable", inline("services")), "timetable")
        .groupBy(*SERVICE_KEY, "stop_id")
        .agg(F.min("earliest_arrival").alias("ready"))
    )
    return (
        calls.join(broadcast_if_small(ready_times), [*SERVICE_KEY, "stop_id"])
        .filter(col("arrival_time") >= col("ready"))
        .groupBy(TRIP_KEY)
        .agg(F.min("stop_sequence").alias("first_boarding"))
    )


def _relax_trips(arrivals: DataFrame, calls: DataFrame) -> DataFrame:
    """Update earliest arrivals along every trip that can be boarded at a newly improved stop."""
    stop_key = ["timetable", "stop_id"]
    frontier = arrivals.filter("improved").select(
        *stop_key, col("earliest_arrival").alias("ready")
    )
    time = col("arrival_time")
    preceding_window = (
        Window.partitionBy(*TRIP_KEY, "timetable")
        .orderBy("stop_sequence")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = (
        calls.join(broadcast_if_small(frontier), stop_key, "left")
        .withColumn(
            "boarded", F.min(when(time >= col("ready"), time)).over(preceding_window)
        )
        .filter(time >= col("boarded"))
        .select(*stop_key, time.alias("offered"))
    )
    return (
        arrivals.unionByName(candidates, allowMissingColumns=True)
        .groupBy(stop_key)
        .agg(
            F.min("earliest_arrival").alias("known"), F.min("offered").alias("offered")
        )
        .withColumn("earliest_arrival", least("known", "offered"))
        .withColumn("improved", ~col("earliest_arrival").eqNullSafe(col("known")))
        .drop("known", "offered")
    )


def compute_earliest_arrivals(
    schedule: Schedule,
    origin: str | None,
    departure_sec: int = 8 * HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the earliest arrival per date and stop, starting at the origin at ``departure_sec``.

    Each iteration allows one more trip until convergence, so the iteration count depends on the
    most transfers any journey needs. Dates that share a timetable are computed once.
    """
    days = checkpoint(_map_dates_to_timetables(schedule.calendar))
    timetables = days.filter(col("service_date") == col("timetable"))
    calls = stage(
        get_service_calls(schedule.without_repeated_calls(), settings)
        .filter(col("arrival_time") >= departure_sec)
        .drop("line", "direction_id"),
        "calls",
    )
    arrivals = timetables.select(
        "timetable",
        lit(origin).cast("string").alias("stop_id"),
        lit(departure_sec).cast("long").alias("earliest_arrival"),
        lit(True).alias("improved"),
    )
    while not arrivals.filter("improved").isEmpty():
        unconverged = timetables.join(
            arrivals.filter("improved"), "timetable", "left_semi"
        )
        services = broadcast_if_small(
            unconverged.select("timetable", inline("services"))
        )
        boardable = broadcast_if_small(
            _find_boardable_trips(arrivals, timetables, calls)
        )
        # Repartition before the join fans calls out to their timetables, so that only reachable
        # calls are shuffled, once each.
        reachable = calls.join(boardable, TRIP_KEY).filter(
            "stop_sequence >= first_boarding"
        )
        timetable_calls = (
            reachable.drop("first_boarding")
            .repartition(*TRIP_KEY)
            .join(services, SERVICE_KEY)
        )
        arrivals = checkpoint(_relax_trips(arrivals, timetable_calls))
    return (
        arrivals.filter(col("stop_id") != origin)
        .join(days.drop("services"), "timetable")
        .select("service_date", "stop_id", "earliest_arrival")
        .withColumn("travel_sec", col("earliest_arrival") - departure_sec)
    )
