"""Aggregates maintained in Spark's keyed state store and materialized to a table.

A late-arriving row reads and updates only its own group's state, and only that group's date
partition is rewritten. Stateful aggregation needs a stream with a single schema, so there are two
queries: the first converts landing files to partial aggregates, and the second combines them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from railgauge.functions.dates import on_dates
from railgauge.settings import DEFAULTS, Settings
from railgauge.sources.files import FileSystemClient
from railgauge.sources.tables import PartitionedTable, empty_frame
from railgauge.streaming.incremental import PERIOD_COLUMN
from railgauge.streaming.readers import FileFeed, start_file_stream, for_each_batch


class UpsertTable:
    """A table with unique ``keys``, partitioned by a ``day`` expression derived from them.

    Each partition is double-buffered in two slots (the ``side`` column), and a metadata file
    records the active one. An upsert writes the inactive slots and then commits the metadata,
    which makes it atomic and idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day: Column,
    ) -> None:
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._note = f"{path}/_sides.json"
        self._table = PartitionedTable(spark, path, schema, PERIOD_COLUMN)
        self._key, self._day = struct(*keys), day

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only the given dates without listing files in other partitions."""
        slots = self._sides()
        selected_dates = slots.keys() if dates is None else slots.keys() & dates
        if not selected_dates:
            return empty_frame(self._spark, self._table.schema)
        return self._read(
            *(f"{self._table.folder(day)}/side={slots[day]}" for day in selected_dates)
        )

    def upsert(self, updates_df: DataFrame) -> set[date]:
        """Upsert rows by key and return the affected dates."""
        with self._files.staging_folder(self._table.path) as staging_path:
            # The output of a stateful query must be fully materialized exactly once.
            updates_df.write.parquet(f"{staging_path}/rows")
            updates_df = self._read(f"{staging_path}/rows")
            dates = {
                row[0] for row in updates_df.select(self._day).distinct().collect()
            }
            if dates:
                self._store(self._beside_the_others(updates_df, dates), dates)
        return dates

    def _beside_the_others(self, updates_df: DataFrame, dates: set[date]) -> DataFrame:
        stored_df = self.read(dates).withColumn("_key", self._key)
        unchanged_df = stored_df.join(
            updates_df.select(self._key.alias("_key")), "_key", "left_anti"
        )
        return updates_df.unionByName(unchanged_df.drop("_key"))

    def _store(self, df: DataFrame, dates: set[date]) -> None:
        slots = self._sides()
        slots |= {day: 1 - slots.get(day, 1) for day in dates}
        slot_column = on_dates(
            PERIOD_COLUMN, [day for day in dates if slots[day]]
        ).cast("int")
        output_df = df.withColumn(PERIOD_COLUMN, self._day).withColumn(
            "side", slot_column
        )
        self._table.overwrite(output_df.hint("rebalance", PERIOD_COLUMN), "side")
        self._files.write_note(
            self._note, {str(day): slot for day, slot in slots.items()}
        )

    def _sides(self) -> dict[date, int]:
        metadata = self._files.read_note(self._note)
        return {date.fromisoformat(day): slot for day, slot in metadata.items()}

    def _read(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._table.schema).parquet(*paths)


class ChainedQuery:
    """Manages two running queries as one, where the second reads the output of the first."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = queries

    def awaitTermination(self) -> None:
        """Wait for either query to terminate, stop the other, and propagate any failure."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


class KeyedAggregateTable(ABC):
    """A stateful aggregate, updated per group from a feed whose rows may arrive out of order."""

    partial_schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    schema: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.table = UpsertTable(
            spark, f"{folder}/table", self.schema, self.keys, self.day()
        )
        self._files = FileSystemClient(spark)
        self._partials = f"{folder}/handed_on"

    @abstractmethod
    def day(self) -> Column:
        """Return the partition date expression, derived from the key columns."""

    @abstractmethod
    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one batch."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Compute final results from the stream of partial aggregates."""

    def update(self, updates_df: DataFrame) -> set[date]:
        """Upsert the groups changed by a batch and return the affected dates."""
        return self.table.upsert(updates_df)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a static DataFrame as one batch, skipping it if its ID was already processed."""
        self._hand_on(lambda: batch_df, batch_id)
        self.aggregate().awaitTermination()

    def follow(
        self,
        feed: FileFeed,
        interval: str | None = None,
        preprocess: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> StreamingQuery | ChainedQuery:
        """Start ingesting a feed's files, resuming from this folder's checkpoint.

        ``preprocess`` takes each batch and its ID and returns the input rows for this table.
        Without an ``interval``, all files are converted before the aggregation starts.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._hand_on(
                lambda: preprocess(batch_df, batch_id) if preprocess else batch_df,
                batch_id,
            )

        ingest_query = start_file_stream([feed], process_batch, self.folder, interval)
        with ExitStack() as on_failure:
            on_failure.callback(ingest_query.stop)
            if not interval:
                ingest_query.awaitTermination()
            aggregate_query = self.aggregate(interval)
            on_failure.pop_all()
        return (
            ChainedQuery(ingest_query, aggregate_query) if interval else aggregate_query
        )

    def aggregate(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stateful query."""
        self._files.make_folder(self._partials)
        reader = self.spark.readStream.schema(self.partial_schema)
        partials_df = reader.option("recursiveFileLookup", True).parquet(self._partials)
        aggregated_df = self.combine(partials_df)
        checkpoint_location = f"{self.folder}/state"
        return for_each_batch(
            aggregated_df, lambda df, _: self.update(df), checkpoint_location, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _hand_on(self, get_batch: Callable[[], DataFrame], batch_id: int) -> None:
        """Commit a batch's partial aggregates atomically and exactly once.

        ``get_batch`` is not called if the batch has already been committed.
        """
        target_path = f"{self._partials}/{batch_id:08}"
        if not self._files.exists(target_path):
            with self._files.staging_folder(self._partials) as staging_path:
                self.reduce(get_batch()).write.parquet(staging_path)
                self._files.claim(staging_path, target_path)
