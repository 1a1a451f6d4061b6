"""Compute arrival delays and their hourly percentiles from raw stop events.

Everything up to ``event_delays`` is stateless and also supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    try_subtract,
    unix_date,
    xxhash64,
    zeroifnull,
)

from railgauge.functions import bitsets
from railgauge.functions.clock import scheduled_hour
from railgauge.operators.instants import with_scheduled_epoch
from railgauge.operators.joins import get_broadcast_limit, is_oversized
from railgauge.operators.percentiles import DELAY_PERCENTILES, percentile_aggregates
from railgauge.operators.schedule import Schedule, packed_roster, resolve_line
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings

DELAY_COLUMN = "arrival_delay_sec"
HOURLY_KEY = ["service_date", "line", "route_id", "direction_id", "hour"]

# Size of one bitset word when stored as a row of a broadcast table.
_BYTES_PER_WORD = 64


def is_complete() -> Column:
    """Return whether an event has both an observed and a scheduled time."""
    return col("stop_timestamp").isNotNull() & col("scheduled_arrival_time").isNotNull()


def with_arrival_delay(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the scheduled epoch and the arrival delay in seconds (negative if early)."""
    with_epoch = with_scheduled_epoch(
        events, "scheduled_arrival_time", settings.time_zone
    )
    return with_epoch.withColumn(
        DELAY_COLUMN, try_subtract("stop_timestamp", "scheduled_epoch")
    )


def is_plausible(delay: Column, settings: Settings) -> Column:
    """Return whether a delay is in range. Outliers are dropped, as clipping still skews the tail."""
    return F.abs(delay.cast("double")) <= settings.max_delay_sec


def _find_unrostered_runs(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Return ``trip_id, day`` for runs missing from the roster, shuffling only day bitsets."""
    day = unix_date("service_date")
    block_start = col("day_block") * 64
    unrostered_days = col("seen_days").bitwiseAND(bitwise_not(zeroifnull("run_days")))
    return (
        events.groupBy("trip_id", bitsets.block_index(day).alias("day_block"))
        .agg(bit_or(bitsets.bit_mask(day)).alias("seen_days"))
        .join(roster, ["trip_id", "day_block"], "left")
        .filter(unrostered_days != 0)
        .withColumn("day", explode(sequence(block_start, block_start + 63)))
        .filter(bitsets.is_bit_set(unrostered_days, col("day")))
        .select("trip_id", "day")
    )


def _split_known_rostered(
    events: DataFrame, roster: DataFrame
) -> tuple[DataFrame | None, DataFrame]:
    """Split events into those known to be rostered (or ``None``) and those needing a roster join.

    Joining a roster too large to broadcast would shuffle every event. Instead, the few unrostered
    runs are broadcast as a bounded, single-hash Bloom filter. An event whose bit is clear is
    definitely rostered and skips the shuffle; a set bit may be a false positive. In this case
    ``events`` is scanned three times and must be deterministic.
    """
    if events.isStreaming or not is_oversized(roster):
        return None, events
    num_bits = 64 * max(get_broadcast_limit(events.sparkSession) // _BYTES_PER_WORD, 1)

    def hash_to_bit(day: Column) -> Column:
        return pmod(xxhash64("trip_id", day), lit(num_bits))

    unrostered_bit = hash_to_bit(col("day"))
    event_bit = hash_to_bit(unix_date("service_date"))
    bloom = checkpoint(
        _find_unrostered_runs(events, roster)
        .groupBy(bitsets.block_index(unrostered_bit).alias("_word"))
        .agg(bit_or(bitsets.bit_mask(unrostered_bit)).alias("_marks"))
    )
    joined = events.join(
        broadcast(bloom), bitsets.block_index(event_bit) == col("_word"), "left"
    )
    needs_join = isnull("service_date") | bitsets.is_bit_set(
        zeroifnull("_marks"), event_bit
    )
    known, unverified = (
        joined.filter(c).select(events.columns) for c in (~needs_join, needs_join)
    )
    return known, unverified


def flag_rostered(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``rostered``: whether a ``packed_roster`` contains the event's trip on its service date.

    The feed estimates scheduled times for trips added on the day. Their delays look plausible
    but are meaningless, and can only be identified by checking the roster.
    """
    known, unverified = _split_known_rostered(events, roster)
    day = unix_date("service_date")
    is_rostered = coalesce(bitsets.is_bit_set(col("run_days"), day), lit(False))
    flagged = (
        unverified.withColumn("day_block", bitsets.block_index(day))
        .join(roster, ["trip_id", "day_block"], "left")
        .select(*events.columns, is_rostered.alias("rostered"))
    )
    return flagged if known is None else flagged.union(known.select("*", lit(True)))


def filter_rostered(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep the events ``flag_rostered`` would flag. Null trip IDs are dropped before any shuffle."""
    known, unverified = _split_known_rostered(
        events.filter(isnotnull("trip_id")), roster
    )
    day = unix_date("service_date")
    join_condition = (
        (col("trip_id") == col("rostered_trip"))
        & (bitsets.block_index(day) == col("day_block"))
        & bitsets.is_bit_set(col("run_days"), day)
    )
    verified = unverified.join(
        roster.withColumnRenamed("trip_id", "rostered_trip"),
        join_condition,
        "left_semi",
    )
    return verified if known is None else known.union(verified)


def get_valid_arrivals(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return events with a line, a direction and a plausible delay, whether rostered or not."""
    complete = events.filter(
        is_complete() & isnotnull("route_id") & isnotnull("direction_id")
    )
    return (
        with_arrival_delay(resolve_line(complete, settings), settings)
        .filter(is_plausible(col(DELAY_COLUMN), settings))
        .select(
            "service_date",
            "trip_id",
            "line",
            "route_id",
            "direction_id",
            "stop_sequence",
            "stop_id",
            "stop_timestamp",
            scheduled_hour(col("scheduled_arrival_time")).alias("hour"),
            DELAY_COLUMN,
        )
    )


def event_delays(
    events: DataFrame, roster: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the delay of each valid, rostered arrival. Events are not deduplicated."""
    if is_oversized(roster):
        # The roster filter scans its input multiple times, so compute delays after filtering.
        return get_valid_arrivals(filter_rostered(events, roster), settings)
    return filter_rostered(get_valid_arrivals(events, settings), roster)


class DelayBatchLoader:
    """Load ``event_delays`` in batches of dates, using a roster limited to those dates.

    The most recent roster is reused if it covers the requested dates.
    """

    def __init__(
        self, events: DataFrame, schedule: Schedule, settings: Settings = DEFAULTS
    ) -> None:
        self._events = events
        self._schedule = schedule
        self._settings = settings
        self._covered: set[date] = set()
        self._delays: DataFrame | None = None

    def on(self, dates: Collection[date]) -> DataFrame:
        """Return all delays for ``dates``. The result may also include other dates."""
        if self._delays is None or not self._covered.issuperset(dates):
            schedule = self._schedule.on(dates)
            roster = packed_roster(schedule.trips, schedule.calendar, self._settings)
            self._covered = set(dates)
            self._delays = event_delays(self._events, roster, self._settings)
        return self._delays


def hourly_delay_summary(delays: DataFrame, counted: bool = False) -> DataFrame:
    """Compute the exact median and 90th percentile delay per date, line, direction and hour.

    Grouping uses the scheduled hour, so a late train counts in the hour riders expected it. If
    ``counted`` is true, each input row represents ``n`` arrivals.
    """
    n = F.sum("n") if counted else count("*")
    return delays.groupBy(HOURLY_KEY).agg(
        *percentile_aggregates(DELAY_COLUMN, DELAY_PERCENTILES, counted), n.alias("n")
    )
