"""Tests for computing delays from schedules and stop events, and for auditing excluded events."""

from __future__ import annotations

from datetime import date

import pytest

from railgauge.jobs.quarantine import quarantine_events
from railgauge.operators import event_audits
from railgauge.operators.delays import event_delays, hourly_delay_summary
from railgauge.operators.schedule import packed_roster
from railgauge.settings import Settings
from tests.builders import (
    SERVICE_DATE,
    EIGHT_AM_SECONDS,
    make_stop_times,
    day,
    event,
    service,
    trip,
    values,
)

DST_END_DATE = date(2025, 11, 2)


@pytest.fixture(scope="module")
def roster(build):
    schedule = build.schedule(
        [
            trip(),
            trip("sunday only", service_id="sunday"),
            trip("shuttle", route_id="Red"),
        ],
        [service(), service(DST_END_DATE), service(route_id="Red")]
        + [service(day(3), service_id="sunday")],
    )
    return packed_roster(schedule.trips, schedule.calendar)


def test_delays_include_only_trips_scheduled_on_service_date(build, roster):
    unscheduled_events = [
        event(trip_id=trip_id) for trip_id in ("added", "sunday only", "shuttle", None)
    ]
    # Day 64 has the same bit position as day 0, in the next bitset block.
    events = build.events(
        event(5), event(5), event(service_date=day(64)), *unscheduled_events
    )
    assert (
        values(event_delays(events, roster), "trip_id", "arrival_delay_sec")
        == [("t1", 5)] * 2
    )


def test_line_uses_branch_and_falls_back_to_route(build, roster):
    events = build.events(
        event(route_id="Red"), event(route_id="Red", branch_route_id="Red-A"), event()
    )
    assert values(event_delays(events, roster), "line") == ["Blue", "Red-A"]


def test_implausible_delays_are_dropped_not_clipped(build, roster):
    delays = (-3601, -60, 0, 60, 120, 3600, 3601)
    events = build.events(
        *map(event, delays), event(direction_id=None), event(stop_timestamp=None)
    )
    assert values(hourly_delay_summary(event_delays(events, roster))) == [
        (SERVICE_DATE, "Blue", "Blue", False, 8, 60.0, 2208.0, 5)
    ]


def test_late_arrival_is_assigned_to_scheduled_hour(build, roster):
    events = build.events(event(600, due=9 * 3600 - 1), event(0, due=25 * 3600))
    assert values(event_delays(events, roster), "hour") == [1, 8]


def test_delays_respect_custom_network_settings(build, roster):
    london_settings = Settings(
        time_zone="Europe/London", max_delay_sec=6 * 3600, branch_routes={}
    )
    delays = event_delays(
        build.events(event(0, route_id="Red")), roster, london_settings
    )
    assert values(delays, "line", "arrival_delay_sec") == [("Red", 5 * 3600)]


def test_rejected_events_are_quarantined_with_first_matching_reason(
    spark, build, roster, tmp_path
):
    rejected = {
        "ambiguous_time": event(service_date=DST_END_DATE, due=5400),
        "implausible": event(3601, direction_id=None),
        "missing_key": event(direction_id=None),
        "missing_time": event(trip_id="added", stop_timestamp=None),
        "unbranched": event(9999, route_id="Red"),
        "unrostered": event(trip_id=None, route_id="Red"),
    }
    events = build.events(event(), event(), *rejected.values())
    path = str(tmp_path / "quarantine")

    counts = quarantine_events(events, roster, path)

    assert dict(values(counts, "outcome", "n")) == dict.fromkeys(rejected, 1) | {
        "kept": 2
    }
    assert values(spark.read.parquet(path), "outcome", "stop_timestamp") == [
        (outcome, row["stop_timestamp"]) for outcome, row in rejected.items()
    ]


def test_added_trip_impact_reports_effect_on_median_delay(build, roster):
    added_events = [event(-1800, trip_id=trip_id) for trip_id in ("x", "x", None)]
    impact = event_audits.compute_added_trip_impact(
        build.events(event(10), event(21), *added_events), roster
    )
    assert values(impact) == [(SERVICE_DATE, "Blue", 2, 3, 1, 15.5, -1800.0)]


def test_unrostered_events_match_nearest_stop_time_breaking_ties_by_time_then_trip_id(
    build,
):
    schedule = build.schedule(
        [trip("t1"), trip("t2"), trip("t0")],
        [service()],
        make_stop_times("t2", a=EIGHT_AM_SECONDS)
        + make_stop_times("t1", a=EIGHT_AM_SECONDS)
        + make_stop_times("t0", a=EIGHT_AM_SECONDS + 600),
    )
    events = build.events(
        *(event(delay, trip_id="added") for delay in (-3601, -3600, 0, 300, 301, 4200))
    )
    matches = event_audits.match_unrostered_events(events, schedule)
    assert [row[-2:] for row in values(matches)] == [
        (None, None),
        ("t1", -3600),
        ("t1", 0),
        ("t1", 300),
        ("t0", -299),
        ("t0", 3600),
    ]


def test_delivery_rate_is_not_inflated_by_duplicates_versions_or_added_trips(build):
    schedule = build.schedule(
        [trip(), trip(static_version_key=2), trip("cancelled")],
        [service(), service(static_version_key=2), service(day(1))],
        make_stop_times(a=1, b=2)
        + make_stop_times(version=2, a=1, b=2, c=3)
        + make_stop_times("cancelled", a=9),
    )
    events = build.events(
        event(),
        event(),
        event(trip_id="added"),
        event(stop_sequence=2, stop_timestamp=None),
    )
    rate = event_audits.compute_service_delivery_rate(events, schedule)
    assert values(rate) == [(SERVICE_DATE, "Blue", 4, 1, 2, 1, 25.0)]
