"""Read a folder of input tables, each a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators.schedule import Schedule
from railgauge.scratch import get_shared_folder
from railgauge.sources import schemas
from railgauge.sources.alert_archive import ArchiveFormat
from railgauge.sources.buckets import BucketedTable
from railgauge.sources.catalogue import FileCatalogue, read_table, fingerprint_path
from railgauge.sources.events import EventTable
from railgauge.sources.files import FileSystemClient
from railgauge.sources.tables import empty_frame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feeds:
    """Loads input tables on demand, so the folder only needs the tables a job reads.

    File catalogues are stored under ``catalogues``, or in the shared folder by default.
    ``staged`` is a folder with bucketed copies of some tables. A staged copy is read instead of
    its source table as long as the source is unchanged.
    """

    spark: SparkSession
    folder: str
    archive_format: ArchiveFormat = ArchiveFormat()
    catalogues: str | None = None
    staged: str | None = None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def staged_path(self, table: str) -> str:
        return f"{self.staged}/{table}.parquet"

    def catalogue(self, name: str) -> FileCatalogue:
        folder = FileSystemClient(self.spark).in_full(self.path(name))
        root = self.catalogues or f"{get_shared_folder(self.spark)}/catalogues"
        catalogue_name = f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
        return FileCatalogue(self.spark, folder, f"{root}/{catalogue_name}")

    def table(self, name: str, schema: str) -> DataFrame:
        if staged_table := self._staged_copy(name, schema):
            return staged_table.read()
        return read_table(
            self.spark, self.path(name), schema, lambda: self.catalogue(name)
        )

    @property
    def stop_events(self) -> DataFrame:
        return self.table("stop_events", schemas.STOP_EVENTS_SCHEMA)

    @property
    def event_source(self) -> EventTable:
        """The stop event source for ingestion, including whether it is partitioned by date."""
        if staged_table := self._staged_copy("stop_events", schemas.STOP_EVENTS_SCHEMA):
            return EventTable(staged_table.read(), by_date=True)
        fs = FileSystemClient(self.spark)
        path = self.path("stop_events")
        by_date = fs.is_folder(path) and bool(fs.matching(path, "service_date=*"))
        return EventTable(replace(self, staged=None).stop_events, by_date)

    @property
    def trips(self) -> DataFrame:
        return self.table("trips", schemas.TRIPS_SCHEMA)

    @property
    def stop_times(self) -> DataFrame:
        return self.table("stop_times", schemas.STOP_TIMES_SCHEMA)

    @property
    def calendar(self) -> DataFrame:
        return self.table("service_calendar", schemas.SERVICE_CALENDAR_SCHEMA)

    @property
    def schedule(self) -> Schedule:
        return Schedule(self.trips, self.calendar, self.stop_times)

    @property
    def roster_schedule(self) -> Schedule:
        """The schedule without its stop times, which a roster does not need."""
        return Schedule(
            self.trips,
            self.calendar,
            empty_frame(self.spark, schemas.STOP_TIMES_SCHEMA),
        )

    @property
    def schedule_stamps(self) -> dict[str, str]:
        """A fingerprint of each schedule table's files, for change detection."""
        tables = {
            "trips": "trips",
            "calendar": "service_calendar",
            "stop_times": "stop_times",
        }
        return {
            key: fingerprint_path(self.spark, self.path(table))
            for key, table in tables.items()
        }

    @property
    def alert_snapshots(self) -> DataFrame:
        archive_df = self.table("alert_snapshots", self.archive_format.schema)
        return self.archive_format.snapshots(archive_df)

    @property
    def source_index(self) -> DataFrame:
        return self.table("source_index", schemas.SOURCE_INDEX_SCHEMA)

    @property
    def ingest_manifest(self) -> DataFrame:
        return self.table("ingest_manifest", schemas.MANIFEST_SCHEMA)

    @property
    def line_labels(self) -> DataFrame:
        return self._optional("line_labels", schemas.LINE_LABELS_SCHEMA)

    @property
    def effect_labels(self) -> DataFrame:
        return self._optional("effect_labels", schemas.EFFECT_LABELS_SCHEMA)

    def _staged_copy(self, name: str, schema: str) -> BucketedTable | None:
        staged_table = BucketedTable(self.spark, self.staged_path(name), schema)
        if not self.staged or not (fingerprint := staged_table.stamp()):
            return None
        if fingerprint != fingerprint_path(self.spark, self.path(name)):
            log.warning(
                "%s has changed since it was staged; reading it instead",
                self.path(name),
            )
            return None
        return staged_table

    def _optional(self, name: str, schema: str) -> DataFrame:
        exists = FileSystemClient(self.spark).exists(self.path(name))
        return self.table(name, schema) if exists else empty_frame(self.spark, schema)
