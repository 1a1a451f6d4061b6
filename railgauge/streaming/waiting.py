"""Buffer stop events that arrive before the schedule for their service date is published."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from railgauge.functions.dates import on_dates
from railgauge.operators.history import collect_service_dates
from railgauge.operators.schedule import Schedule, get_dates_with_trips
from railgauge.sources import schemas
from railgauge.sources.files import FileSystemClient
from railgauge.sources.tables import PartitionedTable


class PendingEventBuffer:
    """Buffers events until their service date has at least one scheduled trip.

    Each batch records the pending dates and the first batch ID buffered for each. It reads the
    previous batch's metadata rather than its own, so a retry never releases events twice.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystemClient(spark)
        self._folder = folder
        schema = f"{schemas.STOP_EVENTS_SCHEMA}, batch int"
        self._held = PartitionedTable(spark, f"{folder}/events", schema)

    def admit(
        self, events_df: DataFrame, batch_id: int, schedule: Schedule
    ) -> tuple[DataFrame, Schedule]:
        """Buffer events for unscheduled dates and release those whose dates are now scheduled.

        Return all input events plus the released ones, and the schedule restricted to the batch's
        dates and previously pending dates.
        """
        previous_metadata = (
            self._files.read_note(self._note(batch_id - 1)) if batch_id else {}
        )
        first_batch_by_date = {
            date.fromisoformat(day): first_id
            for day, first_id in previous_metadata.items()
        }
        batch_dates = collect_service_dates(events_df)
        schedule = schedule.on(batch_dates | first_batch_by_date.keys())
        scheduled_dates = collect_service_dates(get_dates_with_trips(schedule))

        if unscheduled_dates := batch_dates - scheduled_dates:
            buffered_df = events_df.filter(
                on_dates("service_date", unscheduled_dates)
            ).hint("rebalance", "service_date")
            self._held.overwrite(
                buffered_df.withColumn("batch", lit(batch_id)), "batch"
            )
        released_dates = first_batch_by_date.keys() & scheduled_dates
        for first_id in {first_batch_by_date[day] for day in released_dates}:
            buffered_df = self._held.read(
                [day for day in released_dates if first_batch_by_date[day] == first_id]
            )
            released_df = buffered_df.filter(
                col("batch").between(first_id, batch_id - 1)
            )
            events_df = events_df.union(released_df.drop("batch"))

        pending_entries = (
            dict.fromkeys(unscheduled_dates, batch_id) | first_batch_by_date
        ).items()
        metadata = {
            day.isoformat(): first_id
            for day, first_id in pending_entries
            if day not in scheduled_dates
        }
        self._files.write_note(self._note(batch_id), metadata)
        return events_df, schedule

    def _note(self, batch_id: int) -> str:
        return f"{self._folder}/after-{'odd' if batch_id % 2 else 'even'}-batch.json"
