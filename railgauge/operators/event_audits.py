"""Checks on the event feed: what was left out and why, and what never showed up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from railgauge.functions import bitsets
from railgauge.functions.arithmetic import percent
from railgauge.functions.clock import is_valid_epoch
from railgauge.functions.lines import lacks_branch
from railgauge.operators import delays
from railgauge.operators.delays import DELAY_COLUMN
from railgauge.operators.instants import with_scheduled_epoch
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.percentiles import build_histogram, percentile_aggregates
from railgauge.operators.schedule import (
    SERVICE_KEY,
    TRIP_KEY,
    Schedule,
    packed_roster,
    get_active_trips,
    get_service_calls,
    get_service_days,
)
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings

KEPT = "kept"


def get_rejected_events(
    events: DataFrame, roster: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The events that the delay figures leave out, each with the first reason as ``outcome``."""
    in_repeated_hour = is_valid_epoch(col("scheduled_arrival_time")) & isnull(
        "scheduled_epoch"
    )
    plausible = delays.is_plausible(col(DELAY_COLUMN), settings)
    reason = (
        when(~delays.is_complete(), "missing_time")
        .when(~col("rostered"), "unrostered")
        .when(lacks_branch(settings), "unbranched")
        .when(in_repeated_hour, "ambiguous_time")
        .when(~plausible.eqNullSafe(True), "implausible")
        .when(isnull("route_id") | isnull("direction_id"), "missing_key")
    )
    return (
        delays.with_arrival_delay(delays.flag_rostered(events, roster), settings)
        .select(*events.columns, reason.alias("outcome"))
        .filter(col("outcome").isNotNull())
    )


def count_event_outcomes(events: DataFrame, rejected: DataFrame) -> DataFrame:
    """Events per date, route and outcome. Whatever was not rejected was kept."""
    keys = ["service_date", "route_id"]
    received = events.groupBy(keys).agg(
        lit(KEPT).alias("outcome"), count("*").alias("n")
    )
    dropped = rejected.groupBy(*keys, "outcome").agg(count("*").alias("n"))
    deducted = dropped.withColumns({"outcome": lit(KEPT), "n": -col("n")})
    kept = received.union(deducted).groupBy(*keys, "outcome").agg(F.sum("n").alias("n"))
    return kept.filter(col("n") > 0).union(dropped)


def compute_added_trip_impact(
    events: DataFrame, roster: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Each line's daily median delay with and without the trips that were not on the roster."""
    keys = ["service_date", "line"]
    rostered = col("rostered")
    arrivals = delays.flag_rostered(delays.get_valid_arrivals(events, settings), roster)
    arrivals = arrivals.withColumn("added_trip", when(~rostered, col("trip_id")))
    counts = build_histogram(
        arrivals, [*keys, "rostered", "added_trip"], DELAY_COLUMN
    ).groupBy(keys)
    # Beside a distinct count, the medians would be kept apart for every added trip.
    sizes = counts.agg(
        F.sum(when(rostered, col("n")).otherwise(0)).alias("n_rostered"),
        F.sum(when(~rostered, col("n"))).alias("n_unrostered"),
        count_distinct("added_trip").alias("unrostered_trips"),
    )
    medians = counts.agg(
        *percentile_aggregates(
            when(rostered, col(DELAY_COLUMN)), {"p50_rostered_sec": 50}, counted=True
        ),
        *percentile_aggregates(DELAY_COLUMN, {"p50_all_sec": 50}, counted=True),
    )
    return sizes.filter(col("n_unrostered") > 0).join(medians, keys)


def match_unrostered_events(
    events: DataFrame, schedule: Schedule, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each arrival of an unrostered trip to the nearest scheduled call at its platform.

    Arrivals and calls are each reduced to the distinct seconds of a platform's day. An arrival
    then looks at just the call before it and the call after it, however many are in reach.
    """
    platform_day = ["service_date", "route_id", "direction_id", "stop_id"]
    moment = [*platform_day, "stop_timestamp"]
    columns = ["service_date", "trip_id", *moment[1:]]
    roster = packed_roster(schedule.trips, schedule.calendar, settings)
    arrivals = checkpoint(
        delays.flag_rostered(events.select(columns).dropna(), roster)
        .filter(~col("rostered"))
        .select(columns)
        .distinct()
    )

    visited = broadcast_if_small(arrivals.select(platform_day).distinct())
    calls = (
        get_service_calls(schedule, settings)
        .groupBy(*SERVICE_KEY, "direction_id", "stop_id", "arrival_time")
        .agg(F.min("trip_id").alias("calling"))
        .join(get_service_days(schedule.calendar), SERVICE_KEY)
        .join(visited, platform_day, "left_semi")
    )
    seconds = (
        with_scheduled_epoch(calls, "arrival_time", settings.time_zone)
        .select(
            *platform_day, col("scheduled_epoch").alias("stop_timestamp"), "calling"
        )
        .unionByName(arrivals.select(moment).distinct(), allowMissingColumns=True)
    )

    def candidate(order: Column) -> Column:
        """The last call met in this order. Within a second, the lowest trip id is met last."""
        call = struct(col("stop_timestamp").alias("due"), "calling")
        so_far = Window.partitionBy(platform_day).orderBy(
            order, desc_nulls_last("calling")
        )
        so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return last(when(isnotnull("calling"), call), ignorenulls=True).over(so_far)

    def if_close(side: str) -> Column:
        offset = try_subtract("stop_timestamp", col(side)["due"])
        match = struct(F.abs(offset), col(side).alias("call"), offset.alias("offset"))
        return when(delays.is_plausible(offset, settings), match)

    nearest = least(if_close("before"), if_close("after"))
    matches = (
        seconds.withColumn("before", candidate(asc("stop_timestamp")))
        .withColumn("after", candidate(desc("stop_timestamp")))
        .filter(isnull("calling"))
        .select(
            *moment,
            nearest["call"]["calling"].alias("matched_trip_id"),
            nearest["offset"].alias("offset_sec"),
        )
    )
    return arrivals.join(matches, moment).select(
        *columns, "matched_trip_id", "offset_sec"
    )


def compute_service_delivery_rate(
    events: DataFrame, schedule: Schedule, settings: Settings = DEFAULTS
) -> DataFrame:
    """Observed against scheduled stop visits and trips, per line and date that has any event.

    A trip's stops are compared as bit sets of their sequence numbers, so the join is between
    trips and not between single stops.
    """
    sequence = col("stop_sequence")
    block = bitsets.block_index(sequence).alias("block")
    stops = bit_or(bitsets.bit_mask(sequence))
    trip_block = ["service_date", "trip_id", "block"]

    observed = events.groupBy("service_date", "trip_id", block).agg(
        bit_or(when(isnotnull("stop_timestamp"), bitsets.bit_mask(sequence))).alias(
            "seen"
        )
    )
    days = get_service_days(schedule.calendar).join(
        events.select("service_date").distinct(), "service_date", "left_semi"
    )
    scheduled = (
        schedule.stop_times.groupBy(*TRIP_KEY, block)
        .agg(stops.alias("planned"))
        .join(get_active_trips(schedule, settings), TRIP_KEY)
        .join(days, SERVICE_KEY)
        .groupBy(*trip_block, "line")
        .agg(bit_or("planned").alias("planned"))
    )
    delivered = col("planned").bitwiseAND(zeroifnull("seen"))
    per_trip = (
        scheduled.join(observed, trip_block, "left")
        .groupBy("service_date", "line", "trip_id")
        .agg(
            F.sum(bit_count("planned")).alias("scheduled"),
            F.sum(bit_count(delivered)).alias("observed"),
        )
    )
    return per_trip.groupBy("service_date", "line").agg(
        F.sum("scheduled").alias("scheduled_visits"),
        F.sum("observed").alias("observed_visits"),
        count("*").alias("scheduled_trips"),
        count_if(col("observed") == 0).alias("unseen_trips"),
        percent(F.sum("observed"), F.sum("scheduled")).alias("delivery_pct"),
    )
