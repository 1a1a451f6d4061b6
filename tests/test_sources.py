"""Tests for reading externally written files and overwriting stored tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import raise_error
from railgauge.operators.schedule import find_changed_dates
from railgauge.sources import schemas
from railgauge.sources.events import LinkedEventFiles
from railgauge.sources.feeds import Feeds
from railgauge.sources.store import Store
from tests.builders import (
    make_alert,
    make_stop_times,
    day,
    event,
    service,
    trip,
    values,
    write_table,
)
from tests.inspection import get_physical_plan

LAST_MODIFIED = datetime(2026, 2, 1)


def make_source_index(build, links):
    entries = [(day(n), LAST_MODIFIED, link) for n, link in enumerate(links)]
    return build.tuples(schemas.SOURCE_INDEX_SCHEMA, entries)


def test_events_round_trip_through_pandas_parquet(spark, build, tmp_path):
    events = [
        event(5),
        event(stop_timestamp=None, stop_sequence=None, scheduled_arrival_time=None),
    ]
    pd.DataFrame(events).to_parquet(tmp_path / "stop_events.parquet")
    loaded_events = Feeds(spark, str(tmp_path)).stop_events
    assert loaded_events.dtypes == build.events().dtypes
    assert values(loaded_events) == values(build.events(*events))


def test_linked_files_use_single_scan_and_take_dates_from_index(spark, tmp_path):
    paths = [
        tmp_path / name
        for name in ("a b%20.parquet", "[c].parquet", "folder/d.parquet")
    ]
    for i, path in enumerate(paths):
        write_table(path, schemas.STOP_EVENTS_SCHEMA, [event(stop_sequence=i)])
    links = [paths[0], paths[1], paths[2].parent, paths[0]]
    events = LinkedEventFiles(spark).read(
        {day(n): str(link) for n, link in enumerate(links)}
    )
    assert get_physical_plan(events).count(") Scan parquet") == 1
    assert values(events, "service_date", "stop_sequence") == [
        (day(n), n % 3) for n in range(4)
    ]


def test_failed_write_preserves_existing_alert_table(spark, build, tmp_path):
    store = Store(spark, str(tmp_path))
    for alert_id in (1, 2, 3):
        store.write_alerts(build.alerts(make_alert(alert_id)))
    failing_alerts = build.alerts(make_alert(4)).withColumn(
        "header", raise_error("no disk").cast("string")
    )
    with pytest.raises(Exception, match="no disk"):
        store.write_alerts(failing_alerts)
    assert values(store.read_alerts(), "id") == [3]


def test_find_changed_dates_detects_trip_stop_time_and_service_changes(build):
    def make_schedule(service_ids, trips, stop_times):
        calendar = [
            service(day(n), service_id=service_id)
            for n, service_id in enumerate(service_ids)
        ]
        trips = [trip(trip_id, service_id=trip_id[0]) for trip_id in trips]
        return build.schedule(trips, calendar, stop_times)

    before = make_schedule(
        "abcax",
        ["a", "b", "c"],
        make_stop_times("a", s=None) + make_stop_times("c", s=1),
    )
    after = make_schedule(
        "abcxy",
        ["a", "a", "b", "b2", "c"],
        make_stop_times("a", s=None) * 2 + make_stop_times("c", s=2),
    )
    assert values(find_changed_dates(before, after)) == [day(1), day(2), day(3)]
