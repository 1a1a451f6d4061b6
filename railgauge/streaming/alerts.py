"""Streaming tables built from the alert snapshot feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day
from pyspark.sql.streaming import StreamingQuery

from railgauge.functions.clock import midnight
from railgauge.functions.dates import month_start
from railgauge.operators.alerts import (
    OCCURRENCE_KEY,
    aggregate_occurrences,
    aggregate_stop_mentions,
    tracked_snapshots,
)
from railgauge.operators.status import daily_status, with_overlap_dates
from railgauge.settings import DEFAULTS, EMPTY_DATE_RANGE, DateRange, Settings
from railgauge.sources import schemas
from railgauge.streaming.incremental import PeriodPartitionedTable
from railgauge.streaming.keyed import KeyedAggregateTable


class AlertTable(KeyedAggregateTable):
    """One row per alert occurrence, aggregated from snapshots and partitioned by start date.

    ``merge`` also accepts non-streaming batches and never needs to reread earlier ones.
    """

    partial_schema = """
        id bigint, route_id string, direction_id int, `start` timestamp_ntz, stop_id string,
        wording struct<
            unstamped: boolean, stamp: timestamp_ntz, header: string, effect: string, cause: string
        >,
        `end` timestamp_ntz
    """
    keys = OCCURRENCE_KEY
    schema = schemas.ALERTS_SCHEMA

    def day(self) -> Column:
        return col("start").cast("date")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_stop_mentions(tracked_snapshots(batch_df, self.settings))

    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates, deduplicating stops first to avoid keeping stop lists in state."""
        distinct_stops_df = (
            partials_df.dropna(subset="stop_id")
            .select(*OCCURRENCE_KEY, "stop_id")
            .dropDuplicates()
        )
        mentions_df = partials_df.drop("stop_id").unionByName(
            distinct_stops_df, allowMissingColumns=True
        )
        return aggregate_occurrences(mentions_df, stops_repeat=False)


class DailyStatus(AlertTable):
    """Daily status per route over a fixed date range, derived from alert snapshots.

    Months that overlap a batch's alerts are recomputed from complete occurrences, so a status
    invalidated by a revision falls back to the next alert or is cleared. A new range is fully
    backfilled, including dates without alerts, by the first batch or when the query resumes.
    """

    status_schema = "route_id string, date date, effect string, reason string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dates: DateRange,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.dates = dates
        self._note = f"{folder}/decided.json"
        month = month_start("date")
        self.status = PeriodPartitionedTable(
            spark, f"{folder}/status", self.status_schema, month
        )

    def update(self, changed_df: DataFrame) -> set[date]:
        updated_partitions = super().update(changed_df)
        self._decide(updated_partitions)
        return updated_partitions

    def aggregate(self, interval: str | None = None) -> StreamingQuery:
        """Backfill a changed date range before resuming, since an idle feed triggers no batch."""
        if self._files.exists(self._note):
            self._decide(set())
        return super().aggregate(interval)

    def read(self) -> DataFrame:
        return self.status.read().filter(col("date").between(*self.dates))

    def _decide(self, updated_partitions: set[date]) -> None:
        """Recompute and write the status for affected dates, or for all dates if the range is new."""
        range_metadata = {"dates": list(map(str, self.dates))}
        is_new_range = self._files.read_note(self._note) != range_metadata
        affected_range = self.dates if is_new_range else self._reach(updated_partitions)
        if affected_range.days:
            active_alerts_df = self.table.read().filter(
                col("end") > midnight(affected_range.first)
            )
            self.status.overwrite(
                daily_status(active_alerts_df, affected_range, self.settings)
            )
        if is_new_range:
            self._files.write_note(self._note, range_metadata)

    def _reach(self, updated_partitions: set[date]) -> DateRange:
        """Return the whole months spanned by alerts in these partitions, clipped to ``self.dates``.

        An occurrence's end time never decreases, so this includes every date they covered before.
        """
        if not updated_partitions:
            return EMPTY_DATE_RANGE
        first_date, last_date = (
            with_overlap_dates(self.table.read(updated_partitions), self.dates)
            .agg(month_start(F.min("first_day")), last_day(F.max("last_day")))
            .first()
        )
        if first_date is None:
            return EMPTY_DATE_RANGE
        return DateRange(
            max(first_date, self.dates.first), min(last_date, self.dates.last)
        )
