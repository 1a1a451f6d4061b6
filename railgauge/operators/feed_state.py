"""Incremental two-phase aggregations over the event feed.

The first phase reduces a batch of rows to partial aggregates. The second merges partials from
any number of batches, in any order, giving the same result as aggregating the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    struct,
    when,
)

from railgauge.functions import bitsets
from railgauge.functions.arithmetic import floor_div
from railgauge.functions.clock import epoch_to_wall_second
from railgauge.operators.alerts import filter_valid_periods
from railgauge.operators.delays import DELAY_COLUMN
from railgauge.operators.periods import flag_covered
from railgauge.operators.punctuality import is_late
from railgauge.settings import DEFAULTS, Settings

WINDOW_SEC = 3600
SLIDE_SEC = 900
SESSION_GAP_SEC = 900
CLOSURE_EFFECT = "NO_SERVICE"

_LINE_DIRECTION_KEY = ["line", "direction_id"]
_ROUTE_STOP_KEY = ["route_id", "stop_id"]


def aggregate_progress_partials(events: DataFrame) -> DataFrame:
    """Aggregate each run's reported stops into a bitset and track its furthest report."""
    sequence = col("stop_sequence")
    return (
        events.dropna(subset=["trip_id", "stop_sequence", "stop_timestamp"])
        .groupBy(
            "service_date", "trip_id", bitsets.block_index(sequence).alias("block")
        )
        .agg(
            bit_or(bitsets.bit_mask(sequence)).alias("stops"),
            count("*").alias("reports"),
            F.max(struct(sequence, "stop_timestamp", "stop_id")).alias("furthest"),
        )
    )


def trip_progress(partials: DataFrame) -> DataFrame:
    """Return each run's furthest reported stop. Out-of-order reports never reverse progress."""
    merge_aggs = [
        F.sum("reports").alias("reports"),
        F.max("furthest").alias("furthest"),
    ]
    return (
        partials.groupBy("service_date", "trip_id", "block")
        .agg(bit_count(bit_or("stops")).alias("stops_seen"), *merge_aggs)
        .groupBy("service_date", "trip_id")
        .agg(F.sum("stops_seen").alias("stops_seen"), *merge_aggs)
        .withColumns(
            {
                "last_sequence": col("furthest.stop_sequence"),
                "last_timestamp": col("furthest.stop_timestamp"),
                "last_stop_id": col("furthest.stop_id"),
            }
        )
        .drop("furthest")
    )


def aggregate_window_partials(
    delays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute partial delay aggregates per line and sliding window.

    Arrivals are pre-aggregated per slide interval, so only the totals are exploded into windows.
    """
    slide = floor_div(col("stop_timestamp"), SLIDE_SEC) * SLIDE_SEC
    window_starts = F.sequence(
        col("slide") - (WINDOW_SEC - SLIDE_SEC), "slide", lit(SLIDE_SEC)
    )
    return (
        delays.groupBy("line", slide.alias("slide"))
        .agg(
            count("*").alias("n"),
            count_if(is_late(settings)).alias("n_late"),
            F.sum(DELAY_COLUMN).alias("total_delay_sec"),
            F.max(DELAY_COLUMN).alias("max_delay_sec"),
        )
        .withColumn("window_start", explode(window_starts))
        .drop("slide")
    )


def sliding_delay(partials: DataFrame) -> DataFrame:
    """Compute each line's delay metrics over one-hour windows that slide every 15 minutes."""
    return partials.groupBy("line", "window_start").agg(
        F.sum("n").alias("n"),
        F.sum("n_late").alias("n_late"),
        (F.sum("total_delay_sec") / F.sum("n")).alias("mean_delay_sec"),
        F.max("max_delay_sec").alias("max_delay_sec"),
    )


def aggregate_late_partials(
    delays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate arrivals past the lateness threshold per trip and time slot.

    The slot length equals the session gap, so all arrivals in a slot belong to the same session.
    """
    slot = floor_div(col("stop_timestamp"), SESSION_GAP_SEC) * SESSION_GAP_SEC
    return (
        delays.filter(is_late(settings))
        .groupBy(*_LINE_DIRECTION_KEY, slot.alias("slot"), "trip_id")
        .agg(
            F.min("stop_timestamp").alias("earliest"),
            F.max("stop_timestamp").alias("latest"),
            count("*").alias("arrivals"),
            F.max(DELAY_COLUMN).alias("max_delay_sec"),
        )
    )


def get_late_slot_bounds(partials: DataFrame) -> DataFrame:
    """Return the timestamps of the first and last late arrival in each slot."""
    return partials.groupBy(*_LINE_DIRECTION_KEY, "slot").agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


def sessionize_slots(slots: DataFrame) -> DataFrame:
    """Map each slot to the first and last timestamp of its session."""
    slot_window = Window.partitionBy(_LINE_DIRECTION_KEY).orderBy("slot")
    is_same_session = (
        col("earliest") - lag("latest").over(slot_window) <= SESSION_GAP_SEC
    )
    session_window = Window.partitionBy(*_LINE_DIRECTION_KEY, "first_timestamp")
    return (
        slots.withColumn(
            "opening", when(is_same_session, None).otherwise(col("earliest"))
        )
        .withColumn("first_timestamp", F.max("opening").over(slot_window))
        .withColumn("last_timestamp", F.max("latest").over(session_window))
        .select(*_LINE_DIRECTION_KEY, "slot", "first_timestamp", "last_timestamp")
    )


def late_spells(partials: DataFrame, slot_sessions: DataFrame) -> DataFrame:
    """Return one row per session of late arrivals for each line and direction."""
    return (
        partials.join(slot_sessions, [*_LINE_DIRECTION_KEY, "slot"])
        .groupBy(*_LINE_DIRECTION_KEY, "first_timestamp", "last_timestamp")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            count_distinct("trip_id").alias("n_trips"),
            F.max("max_delay_sec").alias("max_delay_sec"),
        )
    )


def sightings(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return observed arrivals with the local wall-clock time used by alerts."""
    arrivals = events.select(
        "service_date", *_ROUTE_STOP_KEY, "trip_id", "stop_timestamp"
    ).dropna()
    wall_second = epoch_to_wall_second(col("stop_timestamp"), settings.time_zone)
    return arrivals.withColumn("wall_second", wall_second)


def get_stop_closures(snapshots: DataFrame) -> DataFrame:
    """Return every stop closure period announced in any snapshot."""
    closures = filter_valid_periods(snapshots.filter(col("effect") == CLOSURE_EFFECT))
    return closures.select(*_ROUTE_STOP_KEY, "start", "end").dropna()


def closed_stop_arrivals(arrivals: DataFrame, closures: DataFrame) -> DataFrame:
    """Count trips observed during an announced stop closure, per date, route and stop."""
    return (
        flag_covered(arrivals, closures, _ROUTE_STOP_KEY)
        .filter("covered")
        .groupBy("service_date", *_ROUTE_STOP_KEY)
        .agg(
            count_distinct("trip_id").alias("n_trips"),
            F.min("stop_timestamp").alias("first_timestamp"),
            F.max("stop_timestamp").alias("last_timestamp"),
        )
    )
