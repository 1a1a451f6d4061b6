"""Tests for feed health audits, using hand-computed expected results."""

from __future__ import annotations

from datetime import datetime

from railgauge.operators.feed_health import (
    count_duplicate_reports,
    find_feed_outages,
    audit_snapshot_outcomes,
)
from railgauge.plans import audits, delays
from railgauge.sources import schemas
from tests.builders import (
    make_alert,
    arrival,
    make_stop_times,
    day,
    event,
    service,
    trip,
    values,
)

HOUR = 3600


def compute_outages(build, events, last_indexed=0):
    """Return feed outages for a route with arrivals scheduled at hours 8, 9, 11 and 25 on three days."""
    stop_times = make_stop_times(
        a=8 * HOUR, b=9 * HOUR, c=11 * HOUR, d=25 * HOUR, e=None
    )
    schedule = build.schedule([trip()], [service(day(n)) for n in range(3)], stop_times)
    index = build.frame(
        schemas.SOURCE_INDEX_SCHEMA, [{"service_date": day(last_indexed)}]
    )
    outages = find_feed_outages(build.events(*events), index, schedule)
    return values(outages, "service_date", "first_hour", "last_hour", "scheduled_hours")


def test_event_without_scheduled_time_counts_as_feed_activity(build):
    events = [
        event(due=9 * HOUR, scheduled_arrival_time=None),
        event(route_id="Orange"),
    ]
    assert compute_outages(build, events) == [(day(0), 8, 8, 1), (day(0), 11, 25, 2)]


def test_late_event_covers_both_scheduled_and_observed_hours(build):
    assert compute_outages(build, [event(HOUR)]) == [(day(0), 11, 25, 2)]
    assert compute_outages(build, [event(HOUR - 1)]) == [(day(0), 9, 25, 3)]


def test_ongoing_outage_is_reported_through_last_expected_date(build):
    valid_events = [event(due=hour * HOUR) for hour in (8, 9, 11, 25)]
    null_timestamp_event = event(0, day(1), stop_timestamp=None)
    assert compute_outages(build, [*valid_events, null_timestamp_event]) == [
        (day(1), 8, 25, 4)
    ]
    assert compute_outages(build, valid_events, last_indexed=2) == [
        (day(1), 8, 25, 4),
        (day(2), 8, 25, 4),
    ]


def test_arrivals_are_counted_as_distinct_duplicate_or_unsequenced(build):
    reports = [
        *[arrival(0)] * 2,
        *(arrival(delay, stop_sequence=2) for delay in (5, 5, 45)),
        *(arrival(delay, stop_sequence=None) for delay in (0, 900)),
        arrival(0, day(1), stop_sequence=None),
    ]
    assert values(count_duplicate_reports(build.delays(*reports))) == [
        (day(0), "Blue", 7, 2, 3, 2, 1, 40),
        (day(1), "Blue", 1, 0, 0, 1, 0, None),
    ]


def test_duplicate_audit_totals_match_delay_row_count(spark, awkward_feeds):
    audit = audits.repeated_report_audit(spark, awkward_feeds)
    counts = values(audit, "calls", "extra_reports", "unsequenced_reports")
    assert sum(map(sum, counts)) == delays.event_delays(spark, awkward_feeds).count()


def test_snapshot_outcome_is_first_matching_reason(build):
    snapshots = [
        *[make_alert(1, start=datetime(2023, 1, 1))] * 2,
        make_alert(2, start=datetime(2022, 12, 31, 23, 59, 59)),
        make_alert(3, start=None),
        make_alert(4, route_id="blue ", start=None),
        make_alert(5, route_id="Bus"),
        make_alert(6, route_id=None, start=None),
    ]
    assert values(audit_snapshot_outcomes(build.snapshots(*snapshots))) == [
        (None, "missing_route", 1, 1),
        (None, "other_route", 1, 1),
        ("Blue", "kept", 2, 1),
        ("Blue", "missing_start", 1, 1),
        ("Blue", "misspelt_route", 1, 1),
        ("Blue", "too_old", 1, 1),
    ]
