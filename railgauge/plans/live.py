"""Queries that run a streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railgauge.plans.inputs import join_stored_counts, create_ingest
from railgauge.scratch import new_scratch_path
from railgauge.sources import ledger, schemas
from railgauge.sources.alert_archive import ArchiveFormat
from railgauge.sources.feeds import Feeds
from railgauge.sources.files import FileSystemClient
from railgauge.streaming.index_refresh import start_index_ingest
from railgauge.streaming.live_tables import LiveTables
from railgauge.streaming.readers import read_index_stream
from railgauge.streaming.replay import Replay, run_replays

_EVENTS_SOURCE = ("stop_events", schemas.STOP_EVENTS_SCHEMA)
_SNAPSHOTS_SOURCE = ("alert_snapshots", ArchiveFormat().schema)


def _run_stream_to_completion(
    feeds: Feeds, table_name: str, *sources: tuple[str, str]
) -> DataFrame:
    """Stream all source rows into a live table and return its contents.

    Directory sources are streamed in place. A single file cannot be streamed directly, so it is
    replayed in batches, with the query stopped and resumed between them.
    """
    replays = {
        name: Replay(feeds.table(name, schema))
        for name, schema in sources
        if not FileSystemClient(feeds.spark).is_folder(feeds.path(name))
    }
    input_dirs = {name: replay.inbox for name, replay in replays.items()}
    live_tables = LiveTables(
        feeds, new_scratch_path(feeds.spark, "live"), inboxes=input_dirs
    )
    run_replays(replays.values(), lambda: live_tables.follow(table_name))
    return live_tables.read(table_name)


def stream_alert_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the alert table as snapshots arrive."""
    return _run_stream_to_completion(
        Feeds(spark, folder), "alert_occurrences", _SNAPSHOTS_SOURCE
    )


def stream_daily_status(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each route's daily status as alerts are added, extended or revised."""
    return _run_stream_to_completion(
        Feeds(spark, folder), "daily_status", _SNAPSHOTS_SOURCE
    )


def stream_hourly_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the exact hourly delay summary, including events arriving days late."""
    return _run_stream_to_completion(
        Feeds(spark, folder), "hourly_delay", _EVENTS_SOURCE
    )


def stream_sliding_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's delay over a one-hour window that slides every 15 minutes."""
    return _run_stream_to_completion(
        Feeds(spark, folder), "sliding_delay", _EVENTS_SOURCE
    )


def stream_late_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Detect incidents from the event feed alone by sessionizing severely delayed arrivals."""
    return _run_stream_to_completion(
        Feeds(spark, folder), "late_spells", _EVENTS_SOURCE
    )


def stream_trip_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Track each run's last known position, handling duplicate and out-of-order events."""
    return _run_stream_to_completion(
        Feeds(spark, folder), "trip_progress", _EVENTS_SOURCE
    )


def stream_closed_stop_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the event and alert streams to count arrivals at stops announced as closed."""
    return _run_stream_to_completion(
        Feeds(spark, folder), "closed_stop_arrivals", _EVENTS_SOURCE, _SNAPSHOTS_SOURCE
    )


def stream_index_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest dates from the index stream and return the manifest with stored counts per date."""
    feeds = Feeds(spark, folder)
    ingest = create_ingest(feeds, feeds.ingest_manifest)
    replay = Replay(feeds.source_index, "csv", ledger.WRITE_OPTIONS)
    checkpoint_path = new_scratch_path(spark, "progress")

    def start_query() -> StreamingQuery:
        return start_index_ingest(
            read_index_stream(spark, replay.inbox), lambda: ingest, checkpoint_path
        )

    run_replays([replay], start_query)
    return join_stored_counts(ingest.store.read_manifest(), ingest.store).drop(
        "delay_rows"
    )
