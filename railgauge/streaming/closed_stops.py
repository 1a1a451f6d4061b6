"""Join the event and alert feeds to detect train arrivals at stops reported as closed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from railgauge.functions.arithmetic import floor_div
from railgauge.functions.clock import DAY, ceil_wall_second
from railgauge.functions.dates import month_start
from railgauge.operators import feed_state
from railgauge.operators.joins import broadcast_if_small
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings
from railgauge.streaming.incremental import MergedAggregateTable, PeriodPartitionedTable
from railgauge.streaming.readers import FileFeed, start_file_stream

_OBSERVATIONS_SCHEMA = """
    service_date date, route_id string, stop_id string, trip_id string,
    stop_timestamp bigint, wall_second bigint
"""
_VISITS_SCHEMA = "service_date date, route_id string, stop_id string, wall_day bigint"
_CLOSURES_SCHEMA = (
    "route_id string, stop_id string, `start` timestamp_ntz, `end` timestamp_ntz"
)
_CONFLICTS_SCHEMA = """
    service_date date, route_id string, stop_id string, n_trips bigint,
    first_timestamp bigint, last_timestamp bigint
"""


class ClosedStopArrivals:
    """Conflicts between observed train arrivals and stop closures reported in alerts.

    Either side of the join may arrive arbitrarily late, so both are persisted. A batch recomputes
    the service dates with new observations, and those with a visit matching a new closure's stop
    and days. An observation's timestamp can be far from its service date, so ``visits`` indexes
    the calendar days on which each stop had arrivals. Duplicate closures trigger no recomputation.
    Duplicate observations do not affect the result, so observations are written without
    deduplication, in a single shuffle.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.folder = folder
        self.settings = settings
        day = col("service_date")
        month = month_start(col("start").cast("date"))
        year = trunc("service_date", "year")
        self.sightings = MergedAggregateTable(
            spark, f"{folder}/sightings", _OBSERVATIONS_SCHEMA, day, None
        )
        self.visits = MergedAggregateTable(
            spark, f"{folder}/visits", _VISITS_SCHEMA, year, {}
        )
        self.closures = MergedAggregateTable(
            spark, f"{folder}/closures", _CLOSURES_SCHEMA, month, {}
        )
        self.table = PeriodPartitionedTable(
            spark, f"{folder}/table", _CONFLICTS_SCHEMA, day
        )

    def follow(
        self, event_feed: FileFeed, snapshot_feed: FileFeed, interval: str | None = None
    ) -> StreamingQuery:
        """Start a single streaming query over both feeds so that they share one checkpoint."""
        return start_file_stream(
            [event_feed, snapshot_feed], self._merge, self.folder, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(
        self, events_df: DataFrame, snapshots_df: DataFrame, batch_id: int
    ) -> None:
        closures_df = feed_state.get_stop_closures(snapshots_df).select(
            "route_id", "stop_id", "start", "end"
        )
        closures_df = checkpoint(closures_df.distinct())
        existing_closures_df = self.closures.read(
            self.closures.periods_of(closures_df), before=batch_id
        )
        new_closures_df = checkpoint(closures_df.subtract(existing_closures_df))
        updated_months, _ = self.closures.add(new_closures_df, batch_id)

        affected_dates, observations_df = self.sightings.add(
            feed_state.sightings(events_df, self.settings), batch_id
        )
        if affected_dates:
            wall_day = floor_div(col("wall_second"), DAY).alias("wall_day")
            visits_df = observations_df.select(
                "service_date", "route_id", "stop_id", wall_day
            )
            self.visits.add(visits_df.distinct(), batch_id)
        if updated_months:
            affected_dates |= self._dates_visited_during(new_closures_df)
        if affected_dates:
            observations_df = self.sightings.read(affected_dates)
            self.table.overwrite(
                feed_state.closed_stop_arrivals(observations_df, self.closures.read())
            )

    def _dates_visited_during(self, closures_df: DataFrame) -> set[date]:
        first_day = floor_div(ceil_wall_second(col("start")), DAY).alias("first_day")
        last_day = floor_div(ceil_wall_second(F.max("end")) - 1, DAY).alias("last_day")
        closure_ranges_df = closures_df.groupBy("route_id", "stop_id", first_day).agg(
            last_day
        )
        visits_df = self.visits.read().join(
            broadcast_if_small(closure_ranges_df), ["route_id", "stop_id"]
        )
        return self.sightings.periods_of(
            visits_df.filter("wall_day BETWEEN first_day AND last_day")
        )
