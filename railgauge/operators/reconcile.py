"""Reconcile the source index with the manifest to find dates to ingest and track the results.

The publisher revises data long after the service date, so there is no high-water mark. Every run
compares the full index with the manifest.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

STORED_COUNT_COLUMNS = ["delay_rows", "observations", "footprint_rows"]


def find_stale_dates(index: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return index rows that are new, revised or lack a manifest timestamp, with a ``reason``."""
    ingested_dates = manifest.select(
        "service_date", col("last_modified").alias("ingested"), lit(True).alias("known")
    )
    reason = (
        when(col("known").isNull(), "new")
        .when(col("ingested").isNull(), "unstamped")
        .when(col("last_modified") > col("ingested"), "revised")
    )
    return (
        index.join(ingested_dates, "service_date", "left")
        .select("service_date", "last_modified", "file_url", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def with_revisions(index: DataFrame, revisions: Mapping[date, int]) -> DataFrame:
    """Advance each date's ``last_modified`` by one microsecond per revision of its rows.

    The result increases whenever the publisher's timestamp or the revision number does, without
    relying on a system clock.
    """
    if not revisions:
        return index
    lookup = pa.table(
        {"service_date": list(revisions), "revision": list(revisions.values())}
    )
    revised_ts = timestamp_micros(unix_micros("last_modified") + zeroifnull("revision"))
    joined = index.join(
        index.sparkSession.createDataFrame(lookup), "service_date", "left"
    )
    return joined.withColumn("last_modified", revised_ts).drop("revision")


def get_backlog(
    index: DataFrame,
    manifest: DataFrame,
    start_date: date | None = None,
    limit: int = 0,
) -> DataFrame:
    """Return stale dates on or after ``start_date``, keeping only the oldest ``limit`` if set."""
    if start_date:
        index = index.filter(col("service_date") >= start_date)
    stale_dates = find_stale_dates(index, manifest).drop("reason")
    return stale_dates.orderBy("service_date").limit(limit) if limit else stale_dates


def get_latest_announcements(announcements: DataFrame) -> DataFrame:
    """Build an index from the latest announcement for each service date."""
    latest = F.max(struct("last_modified", "file_url")).alias("newest")
    return (
        announcements.groupBy("service_date")
        .agg(latest)
        .select("service_date", "newest.*")
    )


def upsert_manifest(manifest: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the manifest with ``entries`` upserted by service date.

    Both inputs have at most one row per date, so a single task merges them and a commit needs no
    shuffle.
    """
    entry = struct("last_modified", "status").alias("entry")
    existing, updates = (
        df.select("service_date", entry, lit(age).alias("age"))
        for df, age in ((manifest, 1), (entries, 0))
    )
    grouped = existing.union(updates).coalesce(1).groupBy("service_date")
    return grouped.agg(min_by("entry", "age").alias("entry")).select(
        "service_date", "entry.*"
    )


def with_stored_counts(
    dates: DataFrame, delay_summary: DataFrame, footprint: DataFrame
) -> DataFrame:
    """Add the counts of stored summary rows, observations and footprint rows for each date."""
    delay_counts = delay_summary.groupBy("service_date").agg(
        count("*").alias("delay_rows"), F.sum("n").alias("observations")
    )
    footprint_counts = footprint.groupBy("service_date").agg(
        count("*").alias("footprint_rows")
    )
    return (
        dates.join(delay_counts, "service_date", "left")
        .join(footprint_counts, "service_date", "left")
        .fillna(0, STORED_COUNT_COLUMNS)
    )
