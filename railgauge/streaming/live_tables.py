"""Registry of streaming tables by name, each connected to its source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railgauge.operators.delays import event_delays
from railgauge.operators.schedule import packed_roster
from railgauge.settings import DEFAULTS, STATUS_PERIOD, DateRange, Settings
from railgauge.sources.feeds import Feeds
from railgauge.streaming.alerts import AlertTable, DailyStatus
from railgauge.streaming.closed_stops import ClosedStopArrivals
from railgauge.streaming.events import (
    HourlyDelays,
    LateArrivalSessions,
    SlidingDelays,
    TripProgress,
)
from railgauge.streaming.incremental import IncrementalTable
from railgauge.streaming.keyed import KeyedAggregateTable, ChainedQuery
from railgauge.streaming.readers import (
    FileFeed,
    create_event_feed,
    read_rejected_files,
    create_snapshot_feed,
)
from railgauge.streaming.waiting import PendingEventBuffer

TABLE_CLASSES = {
    "alert_occurrences": AlertTable,
    "daily_status": DailyStatus,
    "hourly_delay": HourlyDelays,
    "sliding_delay": SlidingDelays,
    "late_spells": LateArrivalSessions,
    "trip_progress": TripProgress,
    "closed_stop_arrivals": ClosedStopArrivals,
}


@dataclass(frozen=True)
class LiveTables:
    """Streaming tables under ``root``, updated as files arrive in the feeds' source folders.

    ``inboxes`` overrides the source folder for ``stop_events`` or ``alert_snapshots``.
    """

    feeds: Feeds
    root: str
    status_dates: DateRange = STATUS_PERIOD
    settings: Settings = DEFAULTS
    inboxes: Mapping[str, str] = field(default_factory=dict)

    def follow(
        self, name: str, interval: str | None = None
    ) -> StreamingQuery | ChainedQuery:
        """Start or resume the query that maintains a table."""
        match table := self._table(name):
            case ClosedStopArrivals():
                return table.follow(self._events(), self._snapshots(), interval)
            case AlertTable():
                return table.follow(self._snapshots(), interval)
            case TripProgress():
                return table.follow(self._events(), interval)
            case _:
                event_buffer = PendingEventBuffer(
                    self.feeds.spark, f"{table.folder}/waiting"
                )
                return table.follow(
                    self._events(), interval, partial(self._delays, event_buffer)
                )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        return self._table(name).read()

    def rejected(self, name: str) -> DataFrame:
        """Return a table's rejected input files and the reason for each rejection."""
        return read_rejected_files(self.feeds.spark, f"{self.root}/{name}")

    def _table(
        self, name: str
    ) -> KeyedAggregateTable | IncrementalTable | ClosedStopArrivals:
        table_class = TABLE_CLASSES[name]
        folder = f"{self.root}/{name}"
        if table_class is DailyStatus:
            return DailyStatus(
                self.feeds.spark, folder, self.status_dates, self.settings
            )
        return table_class(self.feeds.spark, folder, self.settings)

    def _inbox(self, feed_name: str) -> str:
        return self.inboxes.get(feed_name, self.feeds.path(feed_name))

    def _events(self) -> FileFeed:
        return create_event_feed(self.feeds.spark, self._inbox("stop_events"))

    def _delays(
        self, event_buffer: PendingEventBuffer, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Compute delays for the batch and any released buffered events using the current schedule."""
        events_df, schedule = event_buffer.admit(
            batch_df, batch_id, self.feeds.roster_schedule
        )
        roster = packed_roster(schedule.trips, schedule.calendar, self.settings)
        return event_delays(events_df, roster, self.settings)

    def _snapshots(self) -> FileFeed:
        folder = self._inbox("alert_snapshots")
        return create_snapshot_feed(self.feeds.spark, folder, self.feeds.archive_format)
