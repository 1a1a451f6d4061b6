"""Stop event sources for the service dates in the source index."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import ClassVar, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, concat, lit, raise_error

from railgauge.errors import UnreadableFileError
from railgauge.functions.dates import on_dates
from railgauge.sources import schemas
from railgauge.sources.files import FileSystemClient
from railgauge.sources.parquet import (
    FILE_URI_COLUMN,
    Fault,
    find_file_fault,
    matches_file_uri,
    read_inspected_files,
)
from railgauge.threads import parallel_map

# A file missing any of these would be mistaken for a day with no data for some or all lines.
_REQUIRED_COLUMNS = (
    "trip_id",
    "route_id",
    "branch_route_id",
    "direction_id",
    "stop_timestamp",
    "scheduled_arrival_time",
)


class EventSource(Protocol):
    # Whether a subset of dates can be read without a full scan.
    by_date: bool

    def revisions(self) -> dict[date, int]:
        """Return an increasing revision number for dates whose changes the index does not track."""

    def faults(self, urls_by_date: Mapping[date, str]) -> dict[date, Fault]:
        """Return the faults, by date, that can be detected without reading any rows."""

    def read(self, urls_by_date: Mapping[date, str]) -> DataFrame:
        """Read events for one or more dates, given each date's URL from the index."""


@dataclass(frozen=True)
class EventTable:
    """A single table of all dates, optionally partitioned by date. Index URLs are never opened."""

    events: DataFrame
    by_date: bool = False

    def revisions(self) -> dict[date, int]:
        return {}

    def faults(self, urls_by_date: Mapping[date, str]) -> dict[date, Fault]:
        return {}

    def read(self, urls_by_date: Mapping[date, str]) -> DataFrame:
        return self.events.filter(on_dates("service_date", urls_by_date))


@dataclass(frozen=True)
class LinkedEventFiles:
    """One Parquet file or folder per date. The index supplies its URL and service date."""

    spark: SparkSession
    by_date: ClassVar[bool] = True

    def revisions(self) -> dict[date, int]:
        return {}

    def faults(self, urls_by_date: Mapping[date, str]) -> dict[date, Fault]:
        fs = FileSystemClient(self.spark)
        faults = parallel_map(
            lambda url: _find_first_fault(fs, url), list(urls_by_date.values())
        )
        return {
            day: fault for day, fault in zip(urls_by_date, faults, strict=True) if fault
        }

    def read(self, urls_by_date: Mapping[date, str]) -> DataFrame:
        """Read events with one scan per file schema, joining on file URI to add service dates."""
        file_groups = parallel_map(
            FileSystemClient(self.spark).whole_files, list(urls_by_date.values())
        )
        dated_files = [
            (day, file)
            for day, group in zip(urls_by_date, file_groups, strict=True)
            for file in group
        ]
        days, files = zip(*dated_files, strict=True)
        uris = [file.uri for file in files]
        file_dates_df = self.spark.createDataFrame(
            pa.table({"uri": uris, "indexed": list(days)})
        )
        missing_date_error = raise_error(
            concat(lit("No date is known for "), FILE_URI_COLUMN)
        )
        return (
            read_inspected_files(
                self.spark, files, schemas.UNDATED_STOP_EVENTS_SCHEMA, with_uri=True
            )
            .join(broadcast(file_dates_df), matches_file_uri("uri"), "left")
            .select(coalesce("indexed", missing_date_error).alias("service_date"), "*")
            .drop(FILE_URI_COLUMN, "uri", "indexed")
        )


def _find_first_fault(fs: FileSystemClient, url: str) -> Fault | None:
    try:
        faults = [
            find_file_fault(file, _REQUIRED_COLUMNS) for file in fs.whole_files(url)
        ]
    except UnreadableFileError as exc:
        return Fault("unreadable", str(exc))
    return next(filter(None, faults), None)
