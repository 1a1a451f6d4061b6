"""Streaming readers for feeds delivered as files in a landing folder.

Spark's built-in Parquet source applies one schema to every file. These readers stream file paths
instead, then inspect and convert each batch of files the same way a batch job does.
"""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from railgauge.sources import ledger, schemas
from railgauge.sources.alert_archive import ArchiveFormat
from railgauge.sources.catalogue import FEW_FILES, inspect_files, list_files
from railgauge.sources.files import FileSystemClient
from railgauge.sources.footers import DataFile, to_arrow_table
from railgauge.sources.parquet import (
    READ_FAILURES,
    Fault,
    declared_types,
    fault_from_exception,
    find_file_fault,
    read_inspected_files,
)
from railgauge.sources.tables import empty_frame
from railgauge.threads import parallel_map

log = logging.getLogger(__name__)

# Process a backlog in batches of this size so that a failure reprocesses at most one batch.
_MAX_BYTES_PER_TRIGGER = 256 * 1024**3
_REJECTED_FILES_SCHEMA = "path string, reason string, message string, batch bigint"


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", _MAX_BYTES_PER_TRIGGER)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, triggered every ``interval`` or else by ``availableNow``.

    An interrupted batch is retried with the same ID and rows. For an aggregation, each batch
    contains only the updated groups.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_location
    )
    return writer.foreachBatch(handler).trigger(**trigger).start()


@dataclass(frozen=True)
class FileFeed:
    """A feed of Parquet files in ``inbox`` whose schemas may differ.

    Each file must arrive atomically and under a new name.
    """

    spark: SparkSession
    inbox: str
    schema: str
    finish: Callable[[DataFrame], DataFrame] | None = None

    def names(self) -> DataFrame:
        # By default, Spark ignores files modified more than a week before the newest file.
        return list_files(
            _create_stream_reader(self.spark).option("maxFileAge", "36500d"), self.inbox
        )

    def inspect(self, files: list[DataFile]) -> list[DataFile]:
        if len(files) <= FEW_FILES:
            return parallel_map(FileSystemClient(self.spark).inspect, files)
        inspected_df = inspect_files(self.spark.createDataFrame(to_arrow_table(files)))
        return [DataFile(*row) for row in inspected_df.collect()]

    def rows(self, files: Sequence[DataFile]) -> DataFrame:
        df = read_inspected_files(self.spark, files, self.schema, self.inbox)
        return self.finish(df) if self.finish else df

    def hidden_faults(self, files: Sequence[DataFile]) -> dict[str, Fault]:
        """Bisect ``files`` to find those with a valid footer but unreadable rows."""
        try:
            self.rows(files).write.format("noop").mode("overwrite").save()
            return {}
        except READ_FAILURES as exc:
            if not (fault := fault_from_exception(exc)):
                raise
        if middle := len(files) // 2:
            return self.hidden_faults(files[:middle]) | self.hidden_faults(
                files[middle:]
            )
        return {files[0].path: fault}


def create_event_feed(spark: SparkSession, inbox: str) -> FileFeed:
    return FileFeed(spark, inbox, schemas.STOP_EVENTS_SCHEMA)


def create_snapshot_feed(
    spark: SparkSession, inbox: str, archive_format: ArchiveFormat = ArchiveFormat()
) -> FileFeed:
    return FileFeed(spark, inbox, archive_format.schema, archive_format.snapshots)


def start_file_stream(
    feeds: Sequence[FileFeed],
    handler: Callable[..., object],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each feed's new rows, followed by the batch ID.

    Unreadable files and non-empty files with a missing column are skipped and recorded (see
    ``read_rejected_files``). A file with no columns is treated as empty. The handler must be
    idempotent, because a batch is retried after a restart or a file read failure in the handler.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        file_rows = files_df.collect()
        inspected_files = [
            feed.inspect(
                [
                    DataFile(*fields)
                    for *fields, source_index in file_rows
                    if source_index == feed_index
                ]
            )
            for feed_index, feed in enumerate(feeds)
        ]
        faults = {
            file.path: fault
            for feed, files in zip(feeds, inspected_files, strict=True)
            for file in files
            if (fault := find_file_fault(file, declared_types(feed.schema)))
        }
        while True:
            valid_files = [
                [file for file in files if file.path not in faults]
                for files in inspected_files
            ]
            try:
                handler(*map(FileFeed.rows, feeds, valid_files), batch_id)
                break
            except READ_FAILURES as exc:
                faults_per_feed = map(FileFeed.hidden_faults, feeds, valid_files)
                if not fault_from_exception(exc) or not (
                    new_faults := ChainMap(*faults_per_feed)
                ):
                    raise
                faults |= new_faults
        if faults:
            _record_rejected_files(
                feeds[0].spark, faults, f"{folder}/rejected/batch={batch_id}"
            )

    streams = (feed.names().withColumn("feed", lit(i)) for i, feed in enumerate(feeds))
    return for_each_batch(
        reduce(DataFrame.union, streams), process_batch, f"{folder}/progress", interval
    )


def _record_rejected_files(
    spark: SparkSession, faults: Mapping[str, Fault], output_path: str
) -> None:
    for path, (reason, message) in faults.items():
        log.warning("Cannot take in %s (%s): %s", path, reason, message)
    arrow_table = pa.Table.from_pylist(
        [{"path": path, **fault._asdict()} for path, fault in faults.items()]
    )
    spark.createDataFrame(arrow_table).coalesce(1).write.mode("append").parquet(
        output_path
    )


def read_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, reason, message, batch`` for each file rejected by the stream in ``folder``.

    To reprocess a rejected file, deliver it again under a new name.
    """
    if not FileSystemClient(spark).exists(f"{folder}/rejected"):
        return empty_frame(spark, _REJECTED_FILES_SCHEMA)
    return (
        spark.read.schema(_REJECTED_FILES_SCHEMA)
        .parquet(f"{folder}/rejected")
        .dropDuplicates(["path"])
    )


def read_index_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream CSV files that have exactly the three source index columns.

    Use ``ledger.filter_valid_rows`` to drop malformed rows.
    """
    schema = f"{schemas.SOURCE_INDEX_SCHEMA}, {ledger.CORRUPT_RECORD_COLUMN} string"
    return (
        _create_stream_reader(spark)
        .schema(schema)
        .options(**ledger.INDEX_OPTIONS)
        .csv(inbox)
    )
