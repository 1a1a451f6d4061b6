"""Tests for tables derived from alerts, using hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

from railgauge.operators.alert_patterns import duration_profile
from railgauge.operators.alerts import compact_snapshots
from railgauge.operators.calendar_grid import build_legend
from railgauge.plans import alerts, steps
from railgauge.sources import schemas
from tests.builders import (
    make_alert,
    at,
    event,
    service,
    trip,
    values,
    write_archive,
    write_table,
)


def test_alert_day_overlap_includes_each_active_date_within_history(spark, tmp_path):
    first, middle, last = (date(2025, 8, n) for n in (10, 11, 12))
    for name, schema, rows in (
        ("trips", schemas.TRIPS_SCHEMA, [trip()]),
        (
            "service_calendar",
            schemas.SERVICE_CALENDAR_SCHEMA,
            map(service, (first, last)),
        ),
        ("stop_events", schemas.STOP_EVENTS_SCHEMA, [event(0, first), event(0, last)]),
    ):
        write_table(tmp_path / f"{name}.parquet", schema, rows)
    snapshots = [
        make_alert(1, start=datetime(2025, 8, 1), end=datetime(2025, 8, 11)),
        make_alert(2, start=datetime(2025, 8, 11, 23, 59), end=datetime(2025, 9, 9)),
        make_alert(3, start=datetime(2025, 8, 1), end=None),
    ]
    write_archive(tmp_path / "alert_snapshots.parquet", snapshots)
    overlap = steps.alert_day_overlap(spark, str(tmp_path))
    assert values(overlap, "id", "date") == [(1, first), (2, middle), (2, last)]


def test_duration_bucket_includes_lower_bound(build):
    ends = [
        None,
        at(0),
        at(0, 1.999),
        at(0, 2),
        at(0, 6),
        at(0, 12),
        at(0, 47.9),
        at(2),
    ]
    rows = [make_alert(end=end) for end in ends] + [make_alert(effect=None)]
    assert values(duration_profile(build.alerts(*rows))) == [
        (None, "12h_48h", 1, 100),
        ("DETOUR", "12h_48h", 2, 25),
        *(("DETOUR", bucket, 1, 12.5) for bucket in ("2h_6h", "48h_plus", "6h_12h")),
        *(("DETOUR", bucket, 1, 12.5) for bucket in ("invalid", "open", "under_2h")),
    ]


def test_legend_sorts_labels_case_insensitively_and_falls_back_to_effect_code(build):
    ranges = build.tuples(
        "line string, effect string", [("Blue", code) for code in "XXYZM"]
    )
    labels = [("X", "Shut", "No trains"), ("Y", "shut", None), ("Z", "away", "")]
    assert values(
        build_legend(ranges, build.tuples(schemas.EFFECT_LABELS_SCHEMA, labels)).drop(
            "line"
        )
    ) == [
        ("M", "M", "", 2),
        ("X", "Shut", "No trains", 3),
        ("Y", "shut", "", 4),
        ("Z", "away", "", 1),
    ]


def test_upsert_marks_occurrences_inserted_updated_or_unchanged(spark, tmp_path):
    second_batch = {"stamp": datetime(2026, 6, 1)}
    snapshots = [
        *(make_alert(alert_id) for alert_id in (1, 2, 3, 4)),
        make_alert(1, end=at(0, 1), **second_batch),
        make_alert(2, stop_id="a", **second_batch),
        make_alert(3, header=None, stamp=None),
        make_alert(5, **second_batch),
    ]
    write_archive(tmp_path / "alert_snapshots.parquet", snapshots)
    assert values(alerts.alert_table_upsert(spark, str(tmp_path)), "id", "change") == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "updated"),
        (4, "unchanged"),
        (5, "inserted"),
    ]


def test_compact_snapshots_deduplicates_texts_and_stops(build):
    snapshots = [make_alert(header="old", stop_id="a")] * 3
    snapshots += [make_alert(header="new", stamp=at(0), stop_id=stop) for stop in "ab"]
    assert values(
        compact_snapshots(build.snapshots(*snapshots)),
        "header",
        "stop_id",
        "stamp",
        "end",
    ) == [
        (None, "a", at(-5), None),
        (None, "b", at(0), None),
        ("new", None, at(0), at(1)),
        ("old", None, at(-5), at(1)),
    ]
