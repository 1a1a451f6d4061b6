"""Tests for ingest jobs using real files: revisions, failures and restarts."""

from __future__ import annotations

import csv
from datetime import UTC, datetime
from pathlib import Path

import pytest
from railgauge.sources import schemas
from railgauge.sources.alert_archive import ArchiveFormat
from railgauge.sources.feeds import Feeds
from railgauge.sources.ledger import read_index, write_ledger
from tests.builders import (
    make_alert,
    at,
    day,
    values,
    write_archive,
    write_table,
)

SCHEDULED_DAYS = 5


def test_index_round_trips_through_csv(spark, build, tmp_path):
    file_urls = [None, "", ' a "quoted",\nname ']
    rows = [
        (day(n), at(n, 1 / 7) if n else None, url) for n, url in enumerate(file_urls)
    ]
    index = build.tuples(schemas.SOURCE_INDEX_SCHEMA, rows)
    path = str(tmp_path / "index.csv")
    write_ledger(index, path)
    assert values(read_index(spark, path)) == values(index)


def test_read_index_resolves_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "index.csv"
    header = "bytes,last_modified,service_date,file_url"
    path.write_text(f"{header}\n9,1970-01-01 01:00:00+01:00,{day(0)},x\n")
    assert values(read_index(spark, str(path))) == [
        (day(0), datetime.fromtimestamp(0, UTC), "x")
    ]


def test_reads_archive_with_dotted_column_names_and_utc_timestamps(spark, tmp_path):
    path = tmp_path / "alert_snapshots.parquet"
    write_archive(path, [make_alert(start=at(0, 12))], separator=".")
    snapshots = Feeds(
        spark, str(tmp_path), ArchiveFormat("America/New_York")
    ).alert_snapshots
    assert values(snapshots, "route_id", "start") == [("Blue", at(0, 7))]
