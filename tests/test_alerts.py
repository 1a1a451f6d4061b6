"""Tests for alert occurrences, eligibility rules and pattern analysis."""

from __future__ import annotations

from datetime import datetime, timedelta

from railgauge.operators import alert_patterns
from railgauge.operators.alerts import evaluate_alert_eligibility, alert_occurrences
from railgauge.settings import DateRange
from tests.builders import make_alert, at, day, values


def test_occurrence_uses_latest_text_and_max_end_time(build):
    snapshots = build.snapshots(
        make_alert(end=at(0, 20), stop_id="a", stamp=at(-2)),
        make_alert(end=at(0, 18), stop_id="b", stamp=at(-1), header=None),
        make_alert(end=None, stop_id="b", stamp=at(-3)),
    )
    alerts = alert_occurrences(snapshots)
    assert values(alerts, "end", "n_stops", "header") == [(at(0, 20), 2, None)]


def test_null_timestamp_ranks_latest_and_text_breaks_ties(build):
    snapshots = build.snapshots(
        make_alert(header="z", stamp=at(9)),
        *(make_alert(header=header, stamp=None) for header in ("a", "b", None)),
    )
    assert values(alert_occurrences(snapshots), "header") == ["b"]


def test_nightly_occurrences_with_same_id_are_not_merged(build):
    nightly_rows = [make_alert(start=at(n, 21), end=at(n, 27)) for n in range(90)]
    alerts = alert_occurrences(build.snapshots(*nightly_rows))
    assert values(evaluate_alert_eligibility(alerts), "eligible") == [False] * 90
    recurring = alert_patterns.summarize_recurring_alerts(alerts)
    assert values(recurring, "occurrences", "span_hours", "active_hours") == [
        (90, 2142.0, 540.0)
    ]


def test_untracked_routes_and_old_alerts_are_excluded(build):
    cutoff = datetime(2023, 1, 1)
    snapshots = build.snapshots(
        make_alert(1, start=cutoff),
        make_alert(2, start=cutoff - timedelta(microseconds=1)),
        make_alert(3, start=None),
        *(make_alert(4, route_id=route) for route in ("blue", "Blue ", "39", None)),
    )
    assert values(alert_occurrences(snapshots), "id") == [1]


def test_eligibility_rules_at_boundary_values(build):
    cases = [
        ({"effect": None}, True),
        ({"effect": "ACCESSIBILITY_ISSUE"}, False),
        ({"end": at(0, 12)}, True),
        ({"end": at(0, 12) - timedelta(microseconds=1)}, False),
        ({"end": None}, False),
        *(({"n_stops": n}, n in (0, 3)) for n in range(4)),
        ({"header": None}, True),
        ({"header": "Parking lot closed"}, False),
        ({"header": "Orange Line: GARAGE demolition"}, True),
        ({"header": "garage".ljust(42) + "red line"}, True),
        ({"header": "garage".ljust(43) + "red line"}, False),
        ({"header": "x" * 5000 + "parking"}, False),
    ]
    alerts = build.alerts(
        *(make_alert(n, **overrides) for n, (overrides, _) in enumerate(cases))
    )
    expected = [(n, eligible) for n, (_, eligible) in enumerate(cases)]
    assert values(evaluate_alert_eligibility(alerts), "id", "eligible") == expected


def test_revision_history_drops_consecutive_duplicates_across_days(build):
    headers = ["first", "first", "second", "second", "first"]
    snapshots = build.snapshots(
        *(
            make_alert(header=header, stamp=at(0, 16 * n))
            for n, header in enumerate(headers)
        ),
        make_alert(header="unstamped", stamp=None),
    )
    history = alert_patterns.build_revision_history(snapshots)
    assert values(history, "revision", "header", "valid_from", "valid_to") == [
        (1, "first", at(0), at(0, 32)),
        (2, "second", at(0, 32), at(0, 64)),
        (3, "first", at(0, 64), None),
    ]


def test_stop_alert_days_count_overlaps_once_and_merge_adjacent_days(build):
    spans = [(-3, 2), (1, 3), (3, 4), (6, 7), (20, 21)]
    rows = [
        make_alert(n, start=at(start), end=at(end), stop_id="a")
        for n, (start, end) in enumerate(spans)
    ]
    days = alert_patterns.count_stop_alert_days(
        build.snapshots(*rows), build.alerts(*rows), DateRange(day(0), day(9))
    )
    assert values(days) == [("a", "DETOUR", 4, 5, 4)]


def test_clustering_is_transitive_over_shared_ids_and_stops(build):
    rows = [
        make_alert(7, start=at(0), end=at(2), stop_id="a"),
        make_alert(5, start=at(1), end=at(4), stop_id="a", route_id="Red"),
        make_alert(5, start=at(3), end=at(6), stop_id="b"),
        make_alert(8, start=at(6), end=at(7), stop_id="b"),
        make_alert(9, start=at(0), end=at(9)),
    ]
    clusters = alert_patterns.cluster_disruptions(
        build.snapshots(*rows), build.alerts(*rows)
    )
    assert values(
        clusters, "id", "cluster_alert_id", "cluster_size", "cluster_routes"
    ) == [
        (5, 5, 3, 2),
        (5, 5, 3, 2),
        (7, 5, 3, 2),
        (8, 8, 1, 1),
        (9, 9, 1, 1),
    ]
