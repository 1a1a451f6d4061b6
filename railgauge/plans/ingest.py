"""Queries that run the ingest jobs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railgauge.errors import UnindexedDateError
from railgauge.jobs.alert_ingest import ingest_alerts
from railgauge.jobs.delay_ingest import outcome_table
from railgauge.operators import reconcile
from railgauge.plans.inputs import (
    join_stored_counts,
    load_index_via_csv,
    create_ingest,
    create_store,
)
from railgauge.sources.feeds import Feeds

log = logging.getLogger(__name__)


def stale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates whose source file is new or was modified since it was last ingested."""
    feeds = Feeds(spark, folder)
    return reconcile.find_stale_dates(feeds.source_index, feeds.ingest_manifest)


def delay_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load of all indexed dates and return each date's status and stored counts."""
    feeds = Feeds(spark, folder)
    ingest = create_ingest(feeds)
    outcomes = ingest.run(load_index_via_csv(feeds), dates_per_save=0)
    statuses = outcome_table(spark, outcomes).drop("last_modified")
    manifest = ingest.store.read_manifest().drop("status")
    return join_stored_counts(
        statuses.join(manifest, "service_date", "left"), ingest.store
    )


def delay_backfill(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2026, 1, 1),
    limit: int = 10,
) -> DataFrame:
    """Backfill the oldest ``limit`` stale dates from ``start_date`` and return their summaries."""
    feeds = Feeds(spark, folder)
    ingest = create_ingest(feeds, feeds.ingest_manifest)
    ingest.run(load_index_via_csv(feeds), start_date=start_date, limit=limit)
    return ingest.store.delay_summary.read()


def delay_reprocess_date(
    spark: SparkSession, folder: str, service_date: date = date(2026, 8, 18)
) -> DataFrame:
    """Reprocess one date regardless of its manifest state and return its summary."""
    feeds = Feeds(spark, folder)
    ingest = create_ingest(feeds, feeds.ingest_manifest)
    try:
        ingest.run(load_index_via_csv(feeds), only_date=service_date)
    except UnindexedDateError as exc:
        log.error("%s", exc)
    return ingest.store.delay_summary.read()


def alert_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest alert snapshots and return the stored alert table, with one row per occurrence."""
    store = create_store(spark)
    ingest_alerts(Feeds(spark, folder).alert_snapshots, store)
    return store.read_alerts()
