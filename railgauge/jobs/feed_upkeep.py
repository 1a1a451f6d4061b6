"""Feed maintenance: audit source files and stage them as partitioned, bucketed tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from railgauge.sources import schemas
from railgauge.sources.buckets import BucketedTable
from railgauge.sources.catalogue import fingerprint_path
from railgauge.sources.feeds import Feeds
from railgauge.sources.files import FileSystemClient
from railgauge.threads import run_jobs_concurrently

CATALOGUED_SCHEMAS = {
    "stop_events": schemas.STOP_EVENTS_SCHEMA,
    "trips": schemas.TRIPS_SCHEMA,
    "stop_times": schemas.STOP_TIMES_SCHEMA,
}
_PARTITION_COLUMNS = {"stop_events": "service_date", "stop_times": "static_version_key"}
_TARGET_FILE_BYTES = 128 * 1024**2


def audit_feed_files(feeds: Feeds) -> DataFrame:
    """Refresh the event and schedule catalogues, and return audit results for every listed file."""

    def audit_feed(name: str) -> DataFrame:
        return (
            feeds.catalogue(name)
            .audit(CATALOGUED_SCHEMAS[name])
            .withColumn("feed", lit(name))
        )

    audits = run_jobs_concurrently(
        feeds.spark, *(partial(audit_feed, name) for name in CATALOGUED_SCHEMAS)
    )
    output_columns = (
        "feed",
        "path",
        "change",
        "drifted_column",
        "n_rows",
        "n_nulls",
        "fault",
    )
    return reduce(DataFrame.union, audits).select(*output_columns)


def _buckets_for(feeds: Feeds, name: str, partition_column: str) -> int:
    n_partitions = max(feeds.calendar.select(partition_column).distinct().count(), 1)
    return max(
        ceil(
            FileSystemClient(feeds.spark).total_bytes(feeds.path(name))
            / n_partitions
            / _TARGET_FILE_BYTES
        ),
        1,
    )


def stage_feeds(feeds: Feeds, staging_dir: str, buckets: int | None = None) -> Feeds:
    """Stage the two large tables once in a new directory, and return feeds that read from it.

    Events are partitioned by date and stop times by version, so a batch reads only the partitions
    it needs. Both are bucketed by trip to avoid shuffling them when the roster is too large to
    broadcast. By default, ``buckets`` is chosen per table to produce files of about 128 MB.
    """
    staged_feeds = replace(feeds, staged=staging_dir)

    def stage_table(name: str, partition_column: str) -> None:
        table = BucketedTable(
            feeds.spark, staged_feeds.staged_path(name), CATALOGUED_SCHEMAS[name]
        )
        fingerprint = fingerprint_path(feeds.spark, feeds.path(name))
        df = feeds.table(name, table.schema)
        table.write(
            df,
            partition_column,
            buckets or _buckets_for(feeds, name, partition_column),
            fingerprint,
        )

    run_jobs_concurrently(
        feeds.spark,
        *(partial(stage_table, *spec) for spec in _PARTITION_COLUMNS.items()),
    )
    return staged_feeds
