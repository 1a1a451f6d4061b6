"""A persistent catalogue of a folder's files, to avoid rereading unchanged Parquet footers.

Spark lists the folder and joins the listing with the catalogue. Executors then read footers only
for files that are new or whose size or modification time has changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from railgauge.errors import UnreadableFileError
from railgauge.functions.digests import rows_digest
from railgauge.scratch import checkpoint
from railgauge.sources.files import FileSystemClient
from railgauge.sources.footers import DataFile, to_arrow_table, inspect_in_task
from railgauge.sources.parquet import (
    FILE_URI_COLUMN,
    declared_types,
    find_drifted_columns,
    find_file_fault,
    read_inspected_files,
    read_paths,
    without_globbing,
)
from railgauge.sources.tables import empty_frame
from railgauge.sources.versions import VersionLog
from railgauge.threads import parallel_map

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
FEW_FILES = 32
ADDED = "added"
REWRITTEN = "rewritten"
UNCHANGED = "unchanged"
REMOVED = "removed"

# Each task needs a Python worker, and starting one takes longer than reading this many footers.
_FOOTERS_PER_TASK = 512
_LISTING_SCHEMA = "path string, uri string, size bigint, stamp bigint"
_INSPECTION_SCHEMA = f"{_LISTING_SCHEMA}, `rows` bigint, layout string, fault string"
_CATALOGUE_SCHEMA = f"{_INSPECTION_SCHEMA}, change string"


def list_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """List files recursively as ``path, uri, size, stamp`` without opening them.

    Like all Spark readers, this skips hidden and zero-byte files.
    """
    return (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
        .load(without_globbing(folder))
        .selectExpr(
            "path",
            "_metadata.file_path AS uri",
            "length AS size",
            "unix_millis(modificationTime) AS stamp",
        )
    )


def inspect_files(listed: DataFrame) -> DataFrame:
    """Read the listed files' footers on the executors, using only as many tasks as needed.

    Falls back to the driver for files the executors cannot open, e.g. on Hadoop-only file systems.
    """
    spark = listed.sparkSession
    num_tasks = min(
        ceil(listed.count() / _FOOTERS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    repartitioned_df = listed.repartition(max(num_tasks, 1), "path")
    inspected_df = checkpoint(
        repartitioned_df.mapInArrow(inspect_in_task, _INSPECTION_SCHEMA)
    )
    is_unopened = isnull("layout") & isnull("fault")
    if unopened_files := [
        DataFile(*row) for row in inspected_df.filter(is_unopened).collect()
    ]:
        fallback_df = spark.createDataFrame(
            to_arrow_table(
                parallel_map(FileSystemClient(spark).inspect, unopened_files)
            )
        )
        return inspected_df.filter(~is_unopened).union(fallback_df)
    return inspected_df


def _list_files_if_few(fs: FileSystemClient, path: str) -> list[DataFile] | None:
    files = list(islice(fs.data_files(path), FEW_FILES + 1))
    return files if len(files) <= FEW_FILES else None


def _validate_files(files: Iterable[DataFile], schema: str) -> None:
    for file in files:
        if fault := find_file_fault(file, declared_types(schema)):
            raise UnreadableFileError(fault.message)


class FileCatalogue:
    """A catalogue of the current and removed files in ``folder``, stored under ``path``."""

    def __init__(self, spark: SparkSession, folder: str, path: str) -> None:
        self._spark = spark
        self._folder = folder
        self._log = VersionLog(spark, path)

    def refresh(self) -> DataFrame:
        """Update the catalogue and return one row per ``DataFile`` with a ``change`` column.

        ``change`` is ``added``, ``rewritten`` or ``unchanged`` relative to the last refresh, or
        ``removed`` for as long as the file is missing. Safe to call from concurrent processes.
        """
        version = self._log.latest()
        joined_df = checkpoint(
            self._listing().join(self._stored(version), "path", "full")
        )
        is_listed = isnotnull("uri")
        was_present = col("old.change") != REMOVED
        is_unchanged = (col("size") == col("old.size")) & (
            col("stamp") == col("old.stamp")
        )
        needs_inspection = is_listed & ~coalesce(was_present & is_unchanged, lit(False))
        num_changed, num_removed = joined_df.agg(
            count_if(needs_inspection), count_if(was_present & ~is_listed)
        ).first()
        entries_df = joined_df.filter(~needs_inspection).select(
            *[f"old.{name}" for name in DataFile._fields],
            when(is_listed, UNCHANGED).otherwise(REMOVED).alias("change"),
        )
        if num_changed:
            changed_df = joined_df.filter(needs_inspection)
            change_type = when(was_present, REWRITTEN).otherwise(ADDED).alias("change")
            inspected_df = inspect_files(changed_df.drop("old"))
            entries_df = entries_df.union(
                inspected_df.join(changed_df.select("path", change_type), "path")
            )

        def write_entries(folder: str) -> None:
            entries_df.write.parquet(f"{folder}/files")

        if (num_changed or num_removed) and self._log.append(
            version, {"folder": self._folder}, write_entries
        ):
            return self._stored(version + 1).select("old.*")
        return entries_df

    def read_table(self, schema: str) -> DataFrame:
        """Refresh the catalogue and read the folder as one table with the declared schema."""
        return self._rows(self.refresh(), schema)

    def audit(self, schema: str) -> DataFrame:
        """Refresh the catalogue and add per-file ``drifted_column, n_rows, n_nulls`` columns.

        Multiple drifted columns are comma-separated. All three values are null for removed or
        unreadable files. A column missing from a file counts towards ``n_nulls``.
        """
        entries_df = self.refresh()
        columns = declared_types(schema)
        readable_df = entries_df.filter((col("change") != REMOVED) & isnull("fault"))
        files = [DataFile(*row) for row in readable_df.drop("change").collect()]
        null_count = sum(count_if(isnull(name)) for name in columns)
        counts_df = (
            read_inspected_files(
                self._spark, files, schema, self._base(), with_uri=True
            )
            .groupBy(col(FILE_URI_COLUMN).alias("uri"))
            .agg(count("*").alias("n_rows"), null_count.alias("n_nulls"))
        )
        layouts = sorted({file.layout for file in files})
        drifted_columns = [
            ", ".join(find_drifted_columns(layout, schema)) or None
            for layout in layouts
        ]
        drift_schema = pa.schema({"layout": pa.string(), "drifted_column": pa.string()})
        metrics_df = (
            readable_df.select("uri", "layout")
            .join(
                self._spark.createDataFrame(
                    pa.table([layouts, drifted_columns], schema=drift_schema)
                ),
                "layout",
            )
            .join(counts_df, "uri", "left")
            .fillna(0)
        )
        return entries_df.join(metrics_df.drop("layout"), "uri", "left")

    def _listing(self) -> DataFrame:
        if not FileSystemClient(self._spark).exists(self._folder):
            return empty_frame(self._spark, _LISTING_SCHEMA)
        listing_df = list_files(self._spark.read, self._folder)
        return listing_df.coalesce(self._spark.sparkContext.defaultParallelism)

    def _stored(self, version: int) -> DataFrame:
        """Read a catalogue version as ``path`` plus the full entry in an ``old`` struct."""
        if version:
            path = f"{self._log.folder(version)}/files"
            entries_df = self._spark.read.schema(_CATALOGUE_SCHEMA).parquet(path)
        else:
            entries_df = empty_frame(self._spark, _CATALOGUE_SCHEMA)
        return entries_df.select("path", struct("*").alias("old"))

    def _base(self) -> str | None:
        return (
            self._folder
            if FileSystemClient(self._spark).is_folder(self._folder)
            else None
        )

    def _rows(self, entries_df: DataFrame, schema: str) -> DataFrame:
        current_df = entries_df.filter(col("change") != REMOVED)
        depth = regexp_count("path", lit("/"))
        sample_file = F.min(struct(*DataFile._fields))
        samples_df = current_df.groupBy("layout", col("rows") > 0, depth).agg(
            sample_file
        )
        sample_files = [DataFile(*row[-1]) for row in samples_df.collect()]
        _validate_files(sample_files, schema)
        path = col("path")
        # Individual file paths are only needed if files differ or their folders may be nested.
        if len(sample_files) == 1 and not find_drifted_columns(
            sample_files[0].layout, schema
        ):
            path = regexp_replace(path, "[^/]+$", "") if self._base() else path
        layouts_df = (
            current_df.filter(col("rows") > 0).select(path, "layout").distinct()
        )
        return read_paths(
            self._spark, layouts_df.toLocalIterator(), schema, self._base()
        )


def read_table(
    spark: SparkSession, path: str, schema: str, catalogue: Callable[[], FileCatalogue]
) -> DataFrame:
    """Read a file or folder, casting each file from its own schema to the declared one.

    A corrupt file, or a non-empty file with a missing column, raises an error because skipping it
    would silently lose rows. ``catalogue`` is only called for more than ``FEW_FILES`` files.
    """
    fs = FileSystemClient(spark)
    files = _list_files_if_few(fs, path)
    if files is None:
        return catalogue().read_table(schema)
    base_path = path if fs.is_folder(path) else None
    if not files and not base_path:
        raise UnreadableFileError(f"There is no table at {path}.")
    inspected_files = parallel_map(
        fs.inspect, [file for file in files if file.size or not base_path]
    )
    _validate_files(inspected_files, schema)
    return read_inspected_files(spark, inspected_files, schema, base_path)


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or under ``path`` is added, modified or removed."""
    if (files := _list_files_if_few(FileSystemClient(spark), path)) is not None:
        return sha256(repr(sorted(files)).encode()).hexdigest()
    listing_df = list_files(spark.read, path)
    return listing_df.agg(rows_digest(listing_df.columns)).first()[0]
