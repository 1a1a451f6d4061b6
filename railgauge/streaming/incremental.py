"""Incremental aggregates whose partial results are stored in Parquet and merged per period."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from railgauge.functions.dates import on_dates
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings
from railgauge.sources.tables import PartitionedTable
from railgauge.streaming.readers import FileFeed, start_file_stream

PERIOD_COLUMN = "period"

# Maps each non-key column to the aggregate function that merges its values.
MergeFunctions = Mapping[str, Callable[[str], Column]]


class PeriodPartitionedTable:
    """A table partitioned by a day or month derived from a column expression."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: Column
    ) -> None:
        self._table = PartitionedTable(
            spark, path, f"{schema}, {PERIOD_COLUMN} date", PERIOD_COLUMN
        )
        self._period = period

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        return self._table.read(periods).drop(PERIOD_COLUMN)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions that have rows in ``df``."""
        self._table.overwrite(self._filed(df))

    def replace(self, df: DataFrame, periods: Collection[date]) -> None:
        """Replace the given partitions, clearing any that have no rows in ``df``."""
        self._table.replace(self._filed(df), periods)

    def _filed(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        return df.withColumn(PERIOD_COLUMN, self._period).hint(
            "rebalance", PERIOD_COLUMN
        )


class MergedAggregateTable:
    """Rows from all processed batches, merged by key and partitioned by period.

    Each period is double-buffered in two slots, identified by the ``side`` column. A batch merges
    its rows with the latest slot written by an earlier batch and writes to the other slot. A period
    is therefore read from one set of files regardless of the number of batches, and a retried
    batch starts from the same state as its first attempt.

    If ``merge_functions`` is ``None``, rows are stored as is, including duplicates. This suits raw
    rows, which are cheaper to read twice than to checkpoint, and to store than to deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Column,
        merge_functions: MergeFunctions | None,
    ) -> None:
        storage_schema = f"{schema}, batch bigint, {PERIOD_COLUMN} date, side int"
        self._table = PartitionedTable(spark, path, storage_schema, PERIOD_COLUMN)
        self._period = period
        self._folds = merge_functions

    def read(
        self, periods: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to the in-progress batch ID ``before``."""
        stored_df = self._table.read(periods)
        return _filter_by_slots(
            stored_df, _get_latest_slots(_editions(stored_df), before)
        )

    def periods_of(self, df: DataFrame) -> set[date]:
        return {row[0] for row in df.select(self._period).distinct().collect()}

    def add(self, df: DataFrame, batch_id: int) -> tuple[set[date], DataFrame]:
        """Merge a batch and return the affected periods and their updated rows.

        Batch IDs must increase. Periods already written by a later batch are left unchanged.
        """
        if self._folds is not None:
            df = checkpoint(df)
        affected_periods = self.periods_of(df)
        stored_df = self._table.read(affected_periods)
        versions = _editions(stored_df)
        affected_periods -= {
            period
            for stored_batch_id, period, _ in versions
            if stored_batch_id > batch_id
        }
        previous_slots = _get_latest_slots(versions, batch_id)
        slots = {
            period: 1 - previous_slots.get(period, 1) for period in affected_periods
        }
        if affected_periods:
            merged_df = self._fold(
                df.unionByName(_filter_by_slots(stored_df, previous_slots))
            )
            output_df = merged_df.withColumn(PERIOD_COLUMN, self._period).filter(
                on_dates(PERIOD_COLUMN, affected_periods)
            )
            output_df = output_df.withColumns(
                {"batch": lit(batch_id).cast("long"), "side": _build_slot_column(slots)}
            )
            self._table.overwrite(output_df.hint("rebalance", PERIOD_COLUMN), "side")
        return affected_periods, _filter_by_slots(
            self._table.read(affected_periods), slots
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        if self._folds is None:
            return df
        keys = [name for name in df.columns if name not in self._folds]
        agg_exprs = [
            merge_fn(name).alias(name) for name, merge_fn in self._folds.items()
        ]
        return df.groupBy(keys).agg(*agg_exprs) if agg_exprs else df.distinct()


def _editions(stored_df: DataFrame) -> list[tuple[int, date, int]]:
    return sorted(stored_df.select("batch", PERIOD_COLUMN, "side").distinct().collect())


def _get_latest_slots(
    versions: list[tuple[int, date, int]], before: int | None
) -> dict[date, int]:
    return {
        period: slot
        for batch_id, period, slot in versions
        if before is None or batch_id < before
    }


def _build_slot_column(slots: Mapping[date, int]) -> Column:
    return on_dates(
        PERIOD_COLUMN, [period for period, slot in slots.items() if slot]
    ).cast("int")


def _filter_by_slots(stored_df: DataFrame, slots: Mapping[date, int]) -> DataFrame:
    predicate = on_dates(PERIOD_COLUMN, slots) & (
        col("side") == _build_slot_column(slots)
    )
    return stored_df.filter(predicate).drop("batch", PERIOD_COLUMN, "side")


class IncrementalTable(ABC):
    """An incrementally maintained aggregate over a feed whose rows may arrive out of order.

    Each batch is reduced to partial aggregates and merged into the stored partials. Final results
    are then recomputed for the affected periods. Neither step reads its own output, so a batch
    that fails at any point can be recovered by retrying it.
    """

    partial_schema: ClassVar[str]
    folds: ClassVar[MergeFunctions]
    schema: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.folder = folder
        self.settings = settings
        self.partials = MergedAggregateTable(
            spark, f"{folder}/partials", self.partial_schema, self.period(), self.folds
        )
        self.table = PeriodPartitionedTable(
            spark, f"{folder}/table", self.schema, self.period()
        )

    @abstractmethod
    def period(self) -> Column:
        """Return the partition expression, based on key columns shared by partial and final rows."""

    @abstractmethod
    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one batch."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Compute final results from the partial aggregates of all batches."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> set[date]:
        """Merge a batch into the table and return the affected periods."""
        affected_periods, partials_df = self.partials.add(
            self.reduce(batch_df), batch_id
        )
        if affected_periods:
            self.table.overwrite(self.combine(partials_df))
        return affected_periods

    def follow(
        self,
        feed: FileFeed,
        interval: str | None = None,
        preprocess: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that merges a feed's batches, resuming from this folder's checkpoint.

        ``preprocess`` takes each batch and its ID and returns the input rows for this table.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.merge(
                preprocess(batch_df, batch_id) if preprocess else batch_df, batch_id
            )

        return start_file_stream([feed], process_batch, self.folder, interval)

    def read(self) -> DataFrame:
        return self.table.read()
