"""Tests for streaming ingestion of files with varying schemas and the raw events landing table."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from railgauge.operators.alerts import alert_occurrences
from railgauge.sources import schemas
from railgauge.sources.catalogue import FEW_FILES
from railgauge.sources.feeds import Feeds
from railgauge.sources.files import FileSystemClient
from railgauge.streaming.landing import LandedEvents
from railgauge.streaming.live_tables import LiveTables
from tests.builders import (
    make_alert,
    at,
    day,
    event,
    values,
    write_archive,
    write_table,
)


def test_rejects_invalid_files_and_ingests_valid_files_unchanged(
    spark, build, tmp_path
):
    input_dir = tmp_path / "inbox"
    landing_table = LandedEvents(spark, str(tmp_path / "table"))
    red_event = event(route_id="Red", branch_route_id="Red-A")
    null_timestamp_event = event(stop_timestamp=None)
    write_table(input_dir / "typed", schemas.STOP_EVENTS_SCHEMA, [red_event, red_event])
    landing_table.follow(str(input_dir)).awaitTermination()

    pd.DataFrame([null_timestamp_event, event(5, day(1))]).iloc[:, ::-1].assign(
        extra=1
    ).to_parquet(input_dir / "old")
    os.utime(input_dir / "old", (10**9, 10**9))
    pd.DataFrame().to_parquet(input_dir / "bare")
    pd.DataFrame([red_event]).drop(columns="branch_route_id").to_parquet(
        input_dir / "branchless"
    )
    # Write two deliberately corrupt files; the second has an intact Parquet footer.
    (input_dir / "garbage").write_text("not Parquet")
    (input_dir / "torn").write_bytes(
        b"PAR1" + b"\xff" * 300 + (input_dir / "typed").read_bytes()[304:]
    )
    landing_table.follow(str(input_dir)).awaitTermination()

    expected_df = build.events(
        red_event, red_event, null_timestamp_event, event(5, day(1))
    )
    assert landing_table.events().dtypes == expected_df.dtypes and values(
        landing_table.events()
    ) == values(expected_df)
    assert values(landing_table.rejected(), "path", "reason", "batch") == [
        (f"file:{input_dir}/branchless", "missing_column", 1),
        (f"file:{input_dir}/garbage", "unreadable", 1),
        (f"file:{input_dir}/torn", "unreadable", 1),
    ]


def test_landing_table_is_under_half_the_size_of_plain_parquet(spark, build, tmp_path):
    input_dir = str(tmp_path / "inbox")
    landing_table = LandedEvents(spark, str(tmp_path / "table"))
    boundary_events = [
        event(stop_timestamp=timestamp) for timestamp in (None, -(2**63), 2**63 - 1, 0)
    ]
    events = build.events(
        *(event(3 * n + n * n % 7) for n in range(5000)), *boundary_events
    )
    events.coalesce(1).write.parquet(input_dir)
    landing_table.follow(input_dir).awaitTermination()

    assert values(landing_table.events()) == values(events)
    fs = FileSystemClient(spark)
    assert (
        fs.total_bytes(str(tmp_path / "table/events")) < fs.total_bytes(input_dir) / 2
    )


def test_files_with_incompatible_types_do_not_stop_the_stream(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    landing_table = LandedEvents(spark, str(tmp_path / "table"))
    write_table(input_dir / "typed", schemas.STOP_EVENTS_SCHEMA, [event()])
    pd.DataFrame([event()]).assign(service_date=True).to_parquet(input_dir / "flagged")
    pd.DataFrame([event()]).assign(service_date=20261345).to_parquet(
        input_dir / "misdated"
    )
    landing_table.follow(str(input_dir)).awaitTermination()
    assert landing_table.events().count() == 1
    assert values(landing_table.rejected(), "reason") == ["unreadable"] * 2


def test_stream_matches_batch_when_pandas_snapshots_arrive_mid_stream(spark, tmp_path):
    input_dir = tmp_path / "alert_snapshots.parquet"
    feeds = Feeds(spark, str(tmp_path))
    write_archive(input_dir / "first.parquet", [make_alert(stop_id="a")])
    write_archive(
        tmp_path / "later", [make_alert(end=at(3)), make_alert(2, direction_id=1)], "."
    )
    snapshots_pdf = pd.read_parquet(tmp_path / "later")
    snapshots_pdf = snapshots_pdf.astype(
        dict.fromkeys(snapshots_pdf.select_dtypes("datetime"), "datetime64[ns]")
    )
    snapshots_pdf.to_parquet(tmp_path / "later")

    live_tables = LiveTables(feeds, str(tmp_path / "live"))
    query = live_tables.follow("alert_occurrences", interval="1 second")
    try:
        query.processAllAvailable()
        (tmp_path / "later").rename(input_dir / "later.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    expected = values(alert_occurrences(feeds.alert_snapshots))
    assert (
        len(expected) == 2 and values(live_tables.read("alert_occurrences")) == expected
    )
    assert live_tables.rejected("alert_occurrences").isEmpty()
