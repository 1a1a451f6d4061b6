"""Loaders for intermediate tables shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.jobs.delay_ingest import DelayIngest
from railgauge.operators.alerts import alert_occurrences
from railgauge.operators.delays import (
    DelayBatchLoader,
    event_delays,
    hourly_delay_summary,
)
from railgauge.operators.history import (
    DelayHistory,
    History,
    ReportWindows,
    load_overview_delays,
    build_overview_history,
    find_report_windows,
)
from railgauge.operators.reconcile import with_stored_counts
from railgauge.operators.schedule import packed_roster
from railgauge.scratch import new_scratch_path
from railgauge.sources.feeds import Feeds
from railgauge.sources.ledger import read_index, write_ledger
from railgauge.sources.store import Store


def load_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Load the service dates for each trip."""
    feeds = Feeds(spark, folder)
    return packed_roster(feeds.trips, feeds.calendar)


def load_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delay of every valid arrival."""
    return event_delays(Feeds(spark, folder).stop_events, load_roster(spark, folder))


def load_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the hourly delay summary."""
    return hourly_delay_summary(load_delays(spark, folder))


def load_delay_history(spark: SparkSession, folder: str) -> DelayHistory:
    """Load the full daily delay history."""
    return DelayHistory.of(load_hourly_summary(spark, folder))


def overview_delays_in(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, ReportWindows]:
    """Return overview-window delays and the report windows. No roster is built for other dates."""
    feeds = Feeds(spark, folder)
    schedule = feeds.roster_schedule
    delay_loader = DelayBatchLoader(feeds.stop_events, schedule)
    windows = find_report_windows(delay_loader.on, schedule.calendar)
    return load_overview_delays(delay_loader.on, windows), windows


def load_overview_history(spark: SparkSession, folder: str) -> DelayHistory:
    """Load daily delays for the overview window only."""
    return build_overview_history(*overview_delays_in(spark, folder))


def load_line_dates(spark: SparkSession, folder: str) -> History:
    """Load the dates with delay data for each line, without computing delay aggregates."""
    return History.of(load_delays(spark, folder))


def load_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Load alerts, with one row per occurrence."""
    return alert_occurrences(Feeds(spark, folder).alert_snapshots)


def create_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_ingest(feeds: Feeds, manifest: DataFrame | None = None) -> DelayIngest:
    """Create an ingest job with an empty store, seeded with a copy of ``manifest`` if provided."""
    store = create_store(feeds.spark)
    if manifest is not None:
        store.write_manifest(manifest)
    return DelayIngest(feeds.event_source, feeds.schedule, store)


def load_index_via_csv(feeds: Feeds) -> DataFrame:
    """Round-trip the source index through the CSV format that a publisher would provide."""
    path = f"{new_scratch_path(feeds.spark, 'index')}/index.csv"
    write_ledger(feeds.source_index, path)
    return read_index(feeds.spark, path)


def join_stored_counts(dates: DataFrame, store: Store) -> DataFrame:
    return with_stored_counts(dates, store.delay_summary.read(), store.footprint.read())
