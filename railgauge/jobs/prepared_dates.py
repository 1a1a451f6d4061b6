"""Precompute the outputs for a set of dates and share them between writers in one process.

Unless events are partitioned by date, every writer and every retry does a full table scan, even
for a few dates. The result is small: rows are aggregated by date, line and hour or stop.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from railgauge.functions.dates import on_dates
from railgauge.jobs.delay_ingest import ERROR, DelayIngest, IndexEntry, Outcome
from railgauge.operators.history import collect_service_dates
from railgauge.scratch import checkpoint
from railgauge.sources.store import DELAY_SUMMARY, FOOTPRINT, StoreTransaction, Store
from railgauge.threads import run_jobs_concurrently


class _StagedDraft(StoreTransaction):
    """A transaction that checkpoints rows to the shared directory without writing to the store."""

    def __init__(self, base: Store) -> None:
        super().__init__(base)
        self.parts: dict[str, list[DataFrame]] = defaultdict(list)

    def write(
        self, table: str, df: DataFrame, dates: Collection[date] = ()
    ) -> set[date]:
        checkpointed_df = checkpoint(df)
        self.parts[table].append(checkpointed_df)
        return collect_service_dates(checkpointed_df)


class PreparedDates:
    """A snapshot of the summaries, footprints and outcomes an ingest computes for index entries.

    A writer can store any of these entries as it would through the ingest, using its own files and
    transaction, without rereading events or the schedule. Failed dates are not retried.
    """

    def __init__(self, ingest: DelayIngest, entries: Sequence[IndexEntry]) -> None:
        self._store = ingest.store
        self._held = _StagedDraft(ingest.store)
        self._outcomes = dict(
            zip(entries, ingest.store_dates(entries, self._held), strict=True)
        )

    def store_dates(
        self, entries: Sequence[IndexEntry], transaction: StoreTransaction
    ) -> list[Outcome]:
        """Write summaries and footprints to a transaction, and return each date's pending outcome."""
        steps = self.store_summaries, self.store_footprints
        return run_jobs_concurrently(
            self._store.spark, *(partial(step, entries, transaction) for step in steps)
        )[0]

    def store_summaries(
        self, entries: Sequence[IndexEntry], transaction: StoreTransaction
    ) -> list[Outcome]:
        self._write(DELAY_SUMMARY, entries, transaction)
        return [self._outcomes[entry] for entry in entries]

    def store_footprints(
        self, entries: Sequence[IndexEntry], transaction: StoreTransaction
    ) -> None:
        self._write(FOOTPRINT, entries, transaction)

    def _write(
        self, table: str, entries: Sequence[IndexEntry], transaction: StoreTransaction
    ) -> None:
        if dates := [
            entry.service_date
            for entry in entries
            if self._outcomes[entry].status != ERROR
        ]:
            staged_df = reduce(DataFrame.union, self._held.parts[table])
            filtered_df = staged_df.filter(on_dates("service_date", dates))
            transaction.write(table, self._store.by_date(filtered_df), dates)
