"""Streaming tables maintained from the stop event feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, date_from_unix_date

from railgauge.functions.arithmetic import floor_div
from railgauge.functions.clock import DAY
from railgauge.functions.dates import on_dates
from railgauge.operators import feed_state
from railgauge.operators.delays import DELAY_COLUMN, HOURLY_KEY, hourly_delay_summary
from railgauge.operators.percentiles import build_histogram
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings
from railgauge.sources import schemas
from railgauge.streaming.incremental import IncrementalTable, PeriodPartitionedTable
from railgauge.streaming.keyed import KeyedAggregateTable


def _epoch_to_date(column: str) -> Column:
    return date_from_unix_date(floor_div(col(column), DAY).cast("int"))


class HourlyDelays(KeyedAggregateTable):
    """Exact hourly delay summary, computed from event delays.

    The state for each hour is a histogram of at most 7201 distinct delays, so the summary stays
    exact when late-arriving events update it.
    """

    partial_schema = """
        service_date date, line string, route_id string, direction_id boolean, hour int,
        arrival_delay_sec bigint, n bigint
    """
    keys = HOURLY_KEY
    schema = schemas.DELAY_SUMMARY_SCHEMA

    def day(self) -> Column:
        return col("service_date")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return build_histogram(batch_df, HOURLY_KEY, DELAY_COLUMN)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return hourly_delay_summary(partials_df, counted=True)


class TripProgress(IncrementalTable):
    """Furthest observed stop per trip and service date, computed from raw stop events."""

    partial_schema = """
        service_date date, trip_id string, block int, stops bigint, reports bigint,
        furthest struct<stop_sequence: int, stop_timestamp: bigint, stop_id: string>
    """
    folds = {"stops": bit_or, "reports": F.sum, "furthest": F.max}
    schema = """
        service_date date, trip_id string, stops_seen bigint, reports bigint,
        last_sequence int, last_timestamp bigint, last_stop_id string
    """

    def period(self) -> Column:
        return col("service_date")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return feed_state.aggregate_progress_partials(batch_df)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return feed_state.trip_progress(partials_df)


class SlidingDelays(KeyedAggregateTable):
    """Event delays aggregated per line over a one-hour window that slides every 15 minutes."""

    partial_schema = """
        line string, window_start bigint, n bigint, n_late bigint,
        total_delay_sec bigint, max_delay_sec bigint
    """
    keys = ("line", "window_start")
    schema = """
        line string, window_start bigint, n bigint, n_late bigint,
        mean_delay_sec double, max_delay_sec bigint
    """

    def day(self) -> Column:
        return _epoch_to_date("window_start")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return feed_state.aggregate_window_partials(batch_df, self.settings)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return feed_state.sliding_delay(partials_df)


class LateArrivalSessions(IncrementalTable):
    """Sessions of severely delayed arrivals, computed from event delays.

    A session can span any number of days, and one late-arriving row can merge two sessions.
    Session bounds come from the table of time slots with delayed arrivals, which has at most 96
    rows per day, line and direction. Arrival and trip counts are recomputed only for the days in
    which a session changed.
    """

    partial_schema = """
        line string, direction_id boolean, slot bigint, trip_id string,
        earliest bigint, latest bigint, arrivals bigint, max_delay_sec bigint
    """
    folds = {
        "earliest": F.min,
        "latest": F.max,
        "arrivals": F.sum,
        "max_delay_sec": F.max,
    }
    schema = (
        "line string, direction_id boolean, slot bigint, earliest bigint, latest bigint"
    )
    spell_schema = """
        line string, direction_id boolean, first_timestamp bigint, last_timestamp bigint,
        arrivals bigint, n_trips bigint, max_delay_sec bigint
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        start_date = _epoch_to_date("first_timestamp")
        self.spells = PeriodPartitionedTable(
            spark, f"{folder}/spells", self.spell_schema, start_date
        )

    def period(self) -> Column:
        return _epoch_to_date("slot")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return feed_state.aggregate_late_partials(batch_df, self.settings)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return feed_state.get_late_slot_bounds(partials_df)

    def merge(self, batch_df: DataFrame, batch_id: int) -> set[date]:
        affected_dates = super().merge(batch_df, batch_id)
        if affected_dates:
            self._refresh_spells(affected_dates)
        return affected_dates

    def read(self) -> DataFrame:
        return self.spells.read()

    def _refresh_spells(self, affected_dates: set[date]) -> None:
        slots_df = checkpoint(
            feed_state.sessionize_slots(self.table.read()).withColumns(
                {"began": _epoch_to_date("first_timestamp"), "day": self.period()}
            )
        )
        session_dates = slots_df.select("began", "day").distinct().collect()
        changed_start_dates = {
            start for start, day in session_dates if day in affected_dates
        }
        # An extended session may have merged with sessions stored in later date partitions.
        dates_to_rewrite = {
            day for start, day in session_dates if start in changed_start_dates
        }
        dates_to_read = {
            day for start, day in session_dates if start in dates_to_rewrite
        }
        sessions_df = feed_state.late_spells(
            self.partials.read(dates_to_read),
            slots_df.filter(on_dates("began", dates_to_rewrite)),
        )
        self.spells.replace(sessions_df, dates_to_rewrite)
