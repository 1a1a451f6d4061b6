"""Parquet tables that support per-date partition overwrites or full replacement."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railgauge.scratch import checkpoint
from railgauge.sources.files import FileSystemClient
from railgauge.threads import parallel_map


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at ``path``, partitioned by the date column ``partition``."""

    spark: SparkSession
    path: str
    schema: str
    partition: str = "service_date"
    write_options: Mapping[str, str] = field(default_factory=dict, compare=False)

    def folder(self, day: date) -> str:
        return f"{self.path}/{self.partition}={day.isoformat()}"

    def partitions(self, holding: str | None = None) -> set[date]:
        """List existing partitions, optionally only those containing an entry named ``holding``."""
        pattern = f"{self.partition}=[0-9]*" + (f"/{holding}" if holding else "")
        partition_dirs = [
            name.split("/")[0]
            for name in FileSystemClient(self.spark).matching(self.path, pattern)
        ]
        return {date.fromisoformat(name.split("=")[1]) for name in partition_dirs}

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            paths = (
                [self.path] if FileSystemClient(self.spark).exists(self.path) else []
            )
        else:
            paths = [
                self.folder(day) for day in sorted(self.partitions() & set(partitions))
            ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(StructType.fromDDL(self.schema).names)

    def replace(self, df: DataFrame, partitions: Collection[date]) -> None:
        """Replace the contents of ``partitions`` with ``df``, leaving other partitions unchanged.

        Dynamic partition overwrite leaves stale rows in partitions that receive no new data, so
        those are overwritten with empty files in parallel. The operation is idempotent.
        """
        stale_partitions = self.partitions() & set(partitions)
        if stale_partitions:
            df = checkpoint(df)
            stale_partitions -= {
                row[0] for row in df.select(self.partition).distinct().collect()
            }
        self.overwrite(df)
        if stale_partitions:
            empty_df = empty_frame(self.spark, self.schema).drop(self.partition)
            stale_paths = [self.folder(day) for day in stale_partitions]
            parallel_map(
                lambda path: empty_df.write.mode("overwrite").parquet(path), stale_paths
            )

    def overwrite(self, df: DataFrame, *subpartition_columns: str) -> None:
        """Dynamically overwrite only the partitions, or subpartitions, present in ``df``."""
        (
            df.write.mode("overwrite")
            .options(**self.write_options, partitionOverwriteMode="dynamic")
            .partitionBy(self.partition, *subpartition_columns)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class VersionedTable:
    """A partitioned table with immutable files: each write creates a new ``edition`` directory.

    The caller tracks which edition holds each value of ``partition``.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def write(self, df: DataFrame) -> dict[str, str]:
        """Write a new edition and return a mapping from each non-empty partition to its edition ID."""
        edition = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        edition_dir = f"{self.path}/edition={edition}"
        prefix = f"{self.partition}="
        df.write.partitionBy(self.partition).parquet(edition_dir)
        names = FileSystemClient(self.spark).names(edition_dir)
        return {
            name.removeprefix(prefix): edition
            for name in names
            if name.startswith(prefix)
        }

    def read(self, editions_by_partition: Mapping[str, str]) -> DataFrame:
        """Read each given partition from its edition, without listing any other files."""
        if not editions_by_partition:
            return empty_frame(self.spark, self.schema)
        paths = [
            f"{self.path}/edition={edition}/{self.partition}={value}"
            for value, edition in sorted(editions_by_partition.items())
        ]
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(StructType.fromDDL(self.schema).names)


@dataclass(frozen=True)
class DoubleBufferedTable:
    """A table that is fully replaced on each write and left unchanged if the write fails.

    Writes alternate between directories ``a`` and ``b``; ``current.json`` points to the active one.
    """

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        return bool(self._current())

    def stamp(self) -> str | None:
        return self._current().get("stamp")

    def read(self) -> DataFrame:
        """Read the active slot, or return an empty DataFrame if there is none yet."""
        slot = self._current().get("slot")
        return self._read(slot) if slot else empty_frame(self.spark, self.schema)

    def write(self, df: DataFrame) -> None:
        self.prepare(df)
        self.swap()

    def prepare(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` in the inactive slot and read it back, without activating the slot."""
        slot = self._spare()
        df.write.mode("overwrite").parquet(f"{self.path}/{slot}")
        return self._read(slot)

    def swap(self, stamp: str | None = None) -> None:
        """Activate the staged slot."""
        metadata = {"slot": self._spare(), "stamp": stamp}
        FileSystemClient(self.spark).write_note(f"{self.path}/current.json", metadata)

    def _current(self) -> dict[str, str | None]:
        return FileSystemClient(self.spark).read_note(f"{self.path}/current.json")

    def _spare(self) -> str:
        return "b" if self._current().get("slot") == "a" else "a"

    def _read(self, slot: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{slot}")
