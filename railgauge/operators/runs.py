"""Trip time, segment and headway metrics for train runs. A run is one trip on one service date.

Window partitions hold the reports of one run, or one row per train at a platform on one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    shiftleft,
    try_divide,
    when,
    zeroifnull,
)

from railgauge.functions import bitsets
from railgauge.functions.dates import month_start, week_start
from railgauge.functions.lines import is_reported_line
from railgauge.operators.delays import DELAY_COLUMN
from railgauge.operators.history import DelayHistory
from railgauge.operators.overview import trip_time_estimates
from railgauge.operators.percentiles import build_histogram, percentile_aggregates
from railgauge.operators.run_order import get_latest_reports
from railgauge.operators.schedule import TRIP_KEY, Schedule, build_scheduled_roster
from railgauge.operators.status import with_day_effect
from railgauge.settings import DEFAULTS, Settings

RUN_KEY = ["service_date", "trip_id", "line", "direction_id"]


def compute_observed_trip_times(
    delays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each run's duration from its first to its last observed stop, and the delay at both.

    Duplicate reports for a stop resolve to the latest, with ties broken by the largest delay. That
    ordering is packed into one number and the stops into bitsets, so that a run's reports can be
    partially aggregated in a hash aggregate before the shuffle.
    """
    sequence = col("stop_sequence")
    recency = col("stop_timestamp") * (2 * settings.max_delay_sec + 1) + col(
        DELAY_COLUMN
    )
    sequence_bits = shiftleft(sequence.bitwiseAND(63).cast("long"), 56)

    def endpoint_aggregates(prefix: str, sort_key: Column) -> list[Column]:
        return [
            max_by("stop_timestamp", sort_key).alias(f"{prefix}_time"),
            max_by(DELAY_COLUMN, sort_key).alias(f"{prefix}_delay"),
        ]

    return (
        delays.filter(sequence.isNotNull())
        .groupBy(*RUN_KEY, bitsets.block_index(sequence).alias("block"))
        .agg(
            bit_count(bit_or(bitsets.bit_mask(sequence))).alias("stops"),
            F.min(sequence).alias("lowest"),
            F.max(sequence).alias("highest"),
            *endpoint_aggregates("start", recency - sequence_bits),
            *endpoint_aggregates("end", recency + sequence_bits),
        )
        .groupBy(RUN_KEY)
        .agg(
            F.sum("stops").alias("stops_seen"),
            F.min("lowest").alias("first_sequence"),
            F.max("highest").alias("last_sequence"),
            min_by("start_delay", "block").alias("start_delay_sec"),
            max_by("end_delay", "block").alias("end_delay_sec"),
            (max_by("end_time", "block") - min_by("start_time", "block")).alias(
                "observed_sec"
            ),
        )
        .filter(col("stops_seen") > 1)
    )


def find_most_delayed_trips(
    runs: DataFrame,
    alerts: DataFrame,
    per_month: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the runs with the largest final delay per line and month, with that day's alert effect."""
    rank_window = Window.partitionBy("line", "month").orderBy(
        desc("end_delay_sec"), "service_date", "trip_id", "direction_id"
    )
    most_delayed = (
        runs.filter(is_reported_line(settings))
        .withColumn("month", month_start("service_date"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= per_month)
        .select(
            "line",
            "month",
            "rank",
            "service_date",
            "trip_id",
            "direction_id",
            "start_delay_sec",
            "end_delay_sec",
        )
    )
    return with_day_effect(most_delayed, alerts, settings)


def compare_trip_time_estimates(
    history: DelayHistory, runs: DataFrame, schedule: Schedule
) -> DataFrame:
    """Compare the published trip time estimates with recent runs observed from end to end."""
    date_range = history.overview_window
    recent_schedule = schedule.on(date_range.dates())
    endpoint_cols = ["first_sequence", "last_sequence"]
    endpoints_by_version = recent_schedule.stop_times.groupBy(TRIP_KEY).agg(
        F.min("stop_sequence").alias("first"), F.max("stop_sequence").alias("last")
    )
    scheduled_endpoints = (
        build_scheduled_roster(
            recent_schedule.trips, recent_schedule.calendar, history.settings
        )
        .join(endpoints_by_version, TRIP_KEY)
        .groupBy("service_date", "trip_id")
        .agg(
            F.min("first").alias("first_sequence"), F.max("last").alias("last_sequence")
        )
    )
    complete_runs = runs.filter(col("service_date").between(*date_range)).join(
        scheduled_endpoints, ["service_date", "trip_id", *endpoint_cols], "left_semi"
    )
    percentiles = {"observed_p50_sec": 50, "observed_p90_sec": 90}
    observed_stats = complete_runs.groupBy("line").agg(
        count("*").alias("n"), *percentile_aggregates("observed_sec", percentiles)
    )
    return (
        trip_time_estimates(history, schedule)
        .join(observed_stats, "line", "left")
        .select(
            "line",
            "typical_trip_sec",
            "p90_trip_sec",
            zeroifnull("n").alias("complete_runs"),
            *percentiles,
        )
    )


def build_run_segments(delays: DataFrame) -> DataFrame:
    """Return one segment per pair of consecutive observed stops in a run, with the delay gained.

    Runs are partitioned by line, direction and week, so segments can be counted without a reshuffle.
    """
    calls, run_window = get_latest_reports(
        delays.withColumn("week", week_start("service_date")),
        RUN_KEY,
        recency=["stop_timestamp", DELAY_COLUMN, "stop_id"],
        by=["line", "direction_id", "week"],
    )
    return calls.select(
        *RUN_KEY,
        col("stop_id").alias("from_stop_id"),
        lead("stop_id").over(run_window).alias("to_stop_id"),
        (lead(DELAY_COLUMN).over(run_window) - col(DELAY_COLUMN)).alias("gain_sec"),
    ).filter(col("to_stop_id").isNotNull())


def find_slow_segments(delays: DataFrame) -> DataFrame:
    """Compute each segment's weekly median delay gain and the excess over its overall median."""
    segment_key = ["line", "direction_id", "from_stop_id", "to_stop_id"]
    segment_week_key = [*segment_key, "week"]
    segments = build_run_segments(delays).withColumn("week", week_start("service_date"))
    histogram = build_histogram(segments, segment_week_key, "gain_sec")
    weekly = histogram.groupBy(segment_week_key).agg(
        F.sum("n").alias("passages"),
        *percentile_aggregates("gain_sec", {"median_gain_sec": 50}, counted=True),
    )
    baseline = histogram.groupBy(segment_key).agg(
        *percentile_aggregates("gain_sec", {"usual": 50}, counted=True)
    )
    excess = col("median_gain_sec") - col("usual")
    return (
        weekly.join(baseline, segment_key)
        .withColumn("excess_sec", excess)
        .drop("usual")
    )


def compute_headway_regularity(delays: DataFrame) -> DataFrame:
    """Compute monthly headway statistics and the expected rider wait time at each stop.

    A rider arriving at random is more likely to arrive during a long headway, so bunching pushes
    the expected wait above half the mean headway.

    Duplicate reports are partially aggregated before the first shuffle. Trains arriving in the same
    second are not also aggregated, as a task would then have to hold nearly every arrival twice.
    """
    platform_key = ["route_id", "direction_id", "stop_id"]
    platform_day_key = ["service_date", *platform_key]
    arrival_window = Window.partitionBy(platform_day_key).orderBy("arrived")
    arrival = col("arrived")
    previous_arrival = col("previous")
    is_tied = (col("turn") > 1) & arrival.eqNullSafe(previous_arrival)
    arrivals = (
        delays.filter(col("stop_id").isNotNull())
        .groupBy(*platform_day_key, "trip_id")
        .agg(F.min("stop_timestamp").alias("arrived"))
        .withColumn("turn", row_number().over(arrival_window))
        .withColumn("previous", lag(arrival).over(arrival_window))
        .withColumn("gap", when(is_tied, 0).otherwise(arrival - previous_arrival))
    )
    monthly = arrivals.groupBy(
        *platform_key, month_start("service_date").alias("month")
    ).agg(
        count("gap").alias("gaps"),
        F.sum("gap").alias("total"),
        zeroifnull(F.max("gap")).alias("max_gap_sec"),
        F.sum(col("gap").cast("double") * col("gap")).alias("squares"),
    )
    return monthly.filter(col("gaps") > 0).select(
        *platform_key,
        "month",
        "gaps",
        (col("total") / col("gaps")).alias("mean_gap_sec"),
        "max_gap_sec",
        try_divide("squares", col("total") * 2).alias("expected_wait_sec"),
    )
