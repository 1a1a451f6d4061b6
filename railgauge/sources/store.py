"""Persistent storage for the ingestion jobs.

Delay summaries, footprints and their manifest are committed atomically as numbered versions. Data
files are immutable: a writer stages new files, then commits a version containing the manifest and
a mapping from dates to files. As a result, a crash exposes no partial writes, readers get snapshot
isolation, earlier versions stay readable, and multiple writers can run concurrently.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from railgauge.errors import NoAlertsError, UnknownVersionError
from railgauge.functions.dates import on_dates
from railgauge.operators.history import collect_service_dates
from railgauge.operators.reconcile import upsert_manifest
from railgauge.sources import schemas
from railgauge.sources.ledger import read_manifest, write_ledger
from railgauge.sources.tables import (
    VersionedTable,
    PartitionedTable,
    DoubleBufferedTable,
)
from railgauge.sources.versions import VersionLog

log = logging.getLogger(__name__)

DELAY_SUMMARY = "delay_summary"
FOOTPRINT = "footprint"
_SCHEMAS = {
    DELAY_SUMMARY: schemas.DELAY_SUMMARY_SCHEMA,
    FOOTPRINT: schemas.FOOTPRINT_SCHEMA,
}


@dataclass(frozen=True)
class Store:
    """A directory of persisted tables. If ``version`` is None, each read uses the latest version."""

    spark: SparkSession
    root: str
    version: int | None = None

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.root}/versions")

    def at(self, version: int | None = None) -> Store:
        """Return the store pinned to ``version`` (default: its current one). Version 0 is empty."""
        if version is None:
            is_pinned = self.version is not None
            return self if is_pinned else replace(self, version=self.versions.latest())
        if not 0 <= version <= self.versions.latest():
            raise UnknownVersionError(f"{self.root} has no version {version}.")
        return replace(self, version=version)

    def begin(self) -> StoreTransaction:
        return StoreTransaction(self.at())

    def restore(self, version: int) -> int:
        """Roll back to ``version`` by committing its contents as a new version.

        No data is copied and history is preserved. Reverted dates have their manifest timestamps
        cleared, so the next ingestion reprocesses them from the latest events and schedule.
        """
        snapshot = self.at(version)
        while True:
            parent_version = self.versions.latest()
            if snapshot._repeat_after(parent_version):
                return parent_version + 1

    def _repeat_after(self, parent_version: int) -> bool:
        version_log = self.versions
        later_versions = range(self.version + 1, parent_version + 1)
        changed_dates = sorted(
            {
                day
                for version in later_versions
                for day in version_log.note(version)["changed"]
            }
        )
        is_reverted = on_dates(
            "service_date", list(map(date.fromisoformat, changed_dates))
        )
        last_modified = when(~is_reverted, col("last_modified"))
        manifest_df = self.read_manifest().withColumn("last_modified", last_modified)
        metadata = version_log.note(self.version) | {"changed": changed_dates}
        return _append_with_manifest(version_log, parent_version, metadata, manifest_df)

    @property
    def delay_summary(self) -> DailyTable:
        return DailyTable(self, DELAY_SUMMARY)

    @property
    def footprint(self) -> DailyTable:
        return DailyTable(self, FOOTPRINT)

    @property
    def delay_sketches(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/delay_sketches", schemas.DELAY_SKETCHES_SCHEMA
        )

    @property
    def alerts(self) -> DoubleBufferedTable:
        return DoubleBufferedTable(
            self.spark, f"{self.root}/alerts", schemas.ALERTS_SCHEMA
        )

    @property
    def alert_snapshots(self) -> DoubleBufferedTable:
        schema = f"{schemas.ALERT_SNAPSHOTS_SCHEMA}, copies bigint"
        return DoubleBufferedTable(self.spark, f"{self.root}/alert_snapshots", schema)

    def by_date(self, df: DataFrame) -> DataFrame:
        """Repartition by service date so that writes use all cores and produce one file per date.

        Each date has one row per line and hour, or per line and stop, regardless of train volume.
        """
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, "service_date"
        )

    @property
    def manifest_path(self) -> str:
        """Path to the manifest CSV, in the directory of the last version that modified it."""
        version_log = self.versions
        manifest_version = version_log.note(self.at().version).get("manifest", 0)
        return f"{version_log.folder(manifest_version)}/manifest.csv"

    def read_manifest(self) -> DataFrame:
        return read_manifest(self.spark, self.manifest_path)

    def write_manifest(self, entries_df: DataFrame) -> None:
        """Upsert manifest entries by service date in a commit that changes no table data."""
        self.begin().commit(entries_df)

    def read_alerts(self) -> DataFrame:
        if not self.alerts.exists():
            raise NoAlertsError(
                f"There is no alert table in {self.root}; ingest alerts first."
            )
        return self.alerts.read()

    def write_alerts(self, alerts_df: DataFrame) -> None:
        """Overwrite the alert table, sorted to enable data skipping by route and date."""
        self.alerts.write(alerts_df.orderBy("route_id", "start", "id", "direction_id"))


@dataclass(frozen=True)
class DailyTable:
    """A store's delay summary or footprint table, partitioned by service date."""

    store: Store
    name: str

    @property
    def files(self) -> VersionedTable:
        path = f"{self.store.root}/{self.name}"
        return VersionedTable(
            self.store.spark, path, _SCHEMAS[self.name], "service_date"
        )

    def read(self) -> DataFrame:
        metadata = self.store.versions.note(self.store.at().version)
        return self.files.read(metadata.get(self.name, {}))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``, in a single commit."""
        self.replace(df, ())

    def replace(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the date partitions in ``df`` and clear any of ``dates`` absent from it."""
        transaction = self.store.begin()
        transaction.write(self.name, df, dates)
        transaction.commit()


class StoreTransaction:
    """A single writer's staged changes to a store, invisible to readers until committed."""

    def __init__(self, base_snapshot: Store) -> None:
        self._base = base_snapshot
        self._editions: dict[str, dict[date, str | None]] = {
            name: {} for name in _SCHEMAS
        }
        self._changed_by_others: set[date] = set()

    def write(
        self, table_name: str, df: DataFrame, dates: Collection[date] = ()
    ) -> set[date]:
        """Stage an overwrite of ``dates`` and the dates in ``df``; return the dates in ``df``."""
        written_partitions = DailyTable(self._base, table_name).files.write(df)
        editions_by_date = {
            date.fromisoformat(day): edition
            for day, edition in written_partitions.items()
        }
        self._editions[table_name].update(dict.fromkeys(dates) | editions_by_date)
        return set(editions_by_date)

    def clear(self, table_name: str, dates: Collection[date]) -> None:
        self._editions[table_name].update(dict.fromkeys(dates))

    def commit(
        self, entries_df: DataFrame | None = None, dates: Collection[date] | None = None
    ) -> int:
        """Commit the data and manifest entries for ``dates`` (default: all); return the new version.

        The changes are rebased onto any commits made since the transaction began. On a conflicting
        date, the other writer wins unless this transaction's entry has a newer timestamp or none.
        """
        if dates is None:
            entry_dates = (
                set() if entries_df is None else collect_service_dates(entries_df)
            )
            dates = entry_dates.union(*self._editions.values())
        while True:
            self._catch_up()
            commit_dates = set(dates) - self._outdone(
                entries_df, self._changed_by_others.intersection(dates)
            )
            if self._append(entries_df, commit_dates):
                self._base = replace(self._base, version=self._base.version + 1)
                return self._base.version

    def _catch_up(self) -> None:
        version_log = self._base.versions
        for version in range(self._base.version + 1, version_log.latest() + 1):
            log.info("Another writer made version %d first; building on it", version)
            changed_dates = version_log.note(version)["changed"]
            self._changed_by_others.update(map(date.fromisoformat, changed_dates))
            self._base = replace(self._base, version=version)

    def _outdone(
        self, entries_df: DataFrame | None, conflicting_dates: set[date]
    ) -> set[date]:
        if entries_df is None or not conflicting_dates:
            return set()
        committed_df = self._base.read_manifest().selectExpr(
            "service_date", "last_modified AS theirs"
        )
        pending_df = entries_df.filter(
            on_dates("service_date", conflicting_dates) & isnotnull("last_modified")
        )
        joined_df = pending_df.join(committed_df, "service_date")
        return collect_service_dates(
            joined_df.filter("theirs IS NULL OR theirs >= last_modified")
        )

    def _append(self, entries_df: DataFrame | None, dates: set[date]) -> bool:
        version_log = self._base.versions
        parent_version = self._base.version
        metadata = version_log.note(parent_version) | {
            "changed": sorted(map(str, dates))
        }
        for table_name, editions in self._editions.items():
            merged_editions = metadata.get(table_name, {}) | {
                str(d): editions[d] for d in dates if d in editions
            }
            metadata[table_name] = {
                day: edition
                for day, edition in sorted(merged_editions.items())
                if edition
            }
        if entries_df is None or not dates:
            return version_log.append(parent_version, metadata)
        entries_df = entries_df.filter(on_dates("service_date", dates))
        manifest_df = upsert_manifest(self._base.read_manifest(), entries_df)
        return _append_with_manifest(version_log, parent_version, metadata, manifest_df)


def _append_with_manifest(
    version_log: VersionLog,
    parent_version: int,
    metadata: dict[str, object],
    manifest_df: DataFrame,
) -> bool:
    return version_log.append(
        parent_version,
        metadata | {"manifest": parent_version + 1},
        lambda staging_dir: write_ledger(manifest_df, f"{staging_dir}/manifest.csv"),
    )
