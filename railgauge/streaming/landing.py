"""Ingest raw stop event files into a typed table partitioned by service date."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from railgauge.sources import schemas
from railgauge.sources.files import FileSystemClient
from railgauge.sources.parquet import Fault
from railgauge.sources.tables import PartitionedTable
from railgauge.streaming.readers import (
    create_event_feed,
    start_file_stream,
    read_rejected_files,
)

# Stop timestamps have high cardinality and are nearly sorted, so delta encoding is more compact
# than dictionary encoding.
EVENT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#stop_timestamp": "false",
}


class LandedEvents:
    """Raw stop event table under ``folder``. Implements ``EventSource`` for use by ingest jobs.

    Each batch writes its own subpartition under every date it has rows for, and a retry overwrites
    only those subpartitions. A batch becomes visible to readers once all its dates are written.
    A date's revision is derived from its latest batch ID, so late-arriving rows mark it as stale.
    """

    by_date = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._note = f"{folder}/landed.json"
        path = f"{folder}/events"
        schema = f"{schemas.STOP_EVENTS_SCHEMA}, batch bigint"
        self._table = PartitionedTable(
            spark, path, schema, write_options=EVENT_WRITE_OPTIONS
        )

    def follow(self, inbox: str, interval: str | None = None) -> StreamingQuery:
        """Start ingesting files from ``inbox``, resuming from this table's checkpoint."""
        return start_file_stream(
            [create_event_feed(self._spark, inbox)], self._land, self._folder, interval
        )

    def events(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all events, or only the given dates without listing files in other partitions."""
        last_batch_id = (
            FileSystemClient(self._spark).read_note(self._note).get("batch", -1)
        )
        return (
            self._table.read(dates).filter(col("batch") <= last_batch_id).drop("batch")
        )

    def rejected(self) -> DataFrame:
        return read_rejected_files(self._spark, self._folder)

    def revisions(self) -> dict[date, int]:
        last_batch_by_date = (
            FileSystemClient(self._spark).read_note(self._note).get("dates", {})
        )
        return {
            date.fromisoformat(day): batch_id + 1
            for day, batch_id in last_batch_by_date.items()
        }

    def faults(self, links: Mapping[date, str]) -> dict[date, Fault]:
        return {}

    def read(self, links: Mapping[date, str]) -> DataFrame:
        return self.events(links)

    def _land(self, events_df: DataFrame, batch_id: int) -> None:
        """Write a batch of events and commit it in the metadata file.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        output_df = events_df.hint("rebalance", "service_date").withColumn(
            "batch", lit(batch_id)
        )
        self._table.overwrite(output_df, "batch")
        fs = FileSystemClient(self._spark)
        affected_dates = self._table.partitions(holding=f"batch={batch_id}")
        last_batch_by_date = fs.read_note(self._note).get("dates", {})
        last_batch_by_date |= {day.isoformat(): batch_id for day in affected_dates}
        fs.write_note(self._note, {"batch": batch_id, "dates": last_batch_by_date})
