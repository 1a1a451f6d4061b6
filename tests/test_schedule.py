"""Tests for schedule operators, schedule audits and network analysis."""

from __future__ import annotations

from itertools import pairwise

from railgauge.operators import network, schedule_audits
from railgauge.operators.schedule import (
    build_schedule_footprint,
    compute_scheduled_duration,
    build_scheduled_roster,
    compute_scheduled_trip_spans,
)
from tests.builders import (
    SERVICE_DATE,
    EIGHT_AM_SECONDS,
    make_stop_times,
    day,
    service,
    trip,
    values,
)


def test_two_active_versions_produce_two_roster_rows_and_one_span(build):
    schedule = build.schedule(
        [trip(), trip(), trip(static_version_key=2)],
        [service(), service(), service(static_version_key=2)],
        make_stop_times(a=100, b=400)
        + make_stop_times(version=2, a=None, b=500, c=200),
    )
    roster = build_scheduled_roster(schedule.trips, schedule.calendar)
    assert values(roster, "static_version_key") == [1, 2]
    assert values(compute_scheduled_trip_spans(schedule)) == [
        ("Blue", SERVICE_DATE, "t1", 100, 500, 400)
    ]


def test_long_diversion_does_not_shorten_scheduled_duration(build):
    schedule = build.schedule(
        [
            trip("full"),
            trip("short", service_id="works"),
            trip("old", service_id="old"),
        ],
        [service(day(-30), service_id="old"), service(day(-29))]
        + [service(day(-n), service_id="works") for n in range(20)],
        make_stop_times("full", a=0, b=2400)
        + make_stop_times("short", a=0, b=1200)
        + make_stop_times("old", a=0, b=9000),
    )
    assert values(compute_scheduled_duration(schedule, SERVICE_DATE)) == [
        ("Blue", 2400.0, 21)
    ]


def test_footprint_gaps_only_include_stops_served_on_majority_of_days(build):
    service_ids = ["full", "full", "most", "least"]
    schedule = build.schedule(
        [trip(service_id, service_id=service_id) for service_id in set(service_ids)],
        [
            service(day(n), service_id=service_id)
            for n, service_id in enumerate(service_ids)
        ],
        make_stop_times("full", a=1, c=2, b=3, d=4)
        + make_stop_times("most", a=1, c=None, b=3)
        + make_stop_times("least", a=1),
    )
    gaps = schedule_audits.find_footprint_gaps(build_schedule_footprint(schedule))
    assert values(gaps) == [("Blue", day(3), 3, 2, "b,c")]


def test_integrity_audit_counts_each_violation_type(build):
    schedule = build.schedule(
        [trip(), trip(), trip("bare"), trip("idle", service_id="never")],
        [service(), service(service_id="empty"), service(static_version_key=2)],
        make_stop_times(a=20, b=None, c=10) * 2
        + make_stop_times("orphan", a=1)
        + make_stop_times("idle", a=5, b=5),
    )
    assert values(schedule_audits.audit_integrity(schedule)) == [
        (1, 3, 1, 1, 1, 1, 1, 1),
        (2, 0, 0, 0, 0, 1, 0, 0),
    ]


def test_version_diff_reports_first_matching_change_type(build):
    common_trip_ids = ["same", "rerouted", "slower", "turned"]
    renumbered = [
        stop_time | {"stop_sequence": stop_time["stop_sequence"] * 10}
        for stop_time in make_stop_times("same", 4, a=1, b=None)
    ]
    newer_trips = [
        trip(trip_id, static_version_key=4, direction_id=trip_id != "same")
        for trip_id in common_trip_ids
    ]
    schedule = build.schedule(
        [
            *map(trip, common_trip_ids),
            trip("gone"),
            *newer_trips,
            trip("new", static_version_key=4),
        ],
        [],
        [
            stop_time
            for trip_id in common_trip_ids
            for stop_time in make_stop_times(trip_id, a=1, b=None)
        ]
        + renumbered
        + make_stop_times("rerouted", 4, b=1, a=2)
        + make_stop_times("slower", 4, a=1, b=2)
        + make_stop_times("turned", 4, a=1, b=None),
    )
    diff = schedule_audits.diff_versions(schedule.trips, schedule.stop_times)
    assert dict(values(diff, "trip_id", "change")) == {
        "gone": "removed",
        "new": "added",
        "rerouted": "stops_changed",
        "slower": "retimed",
        "turned": "reassigned",
    }


def test_closure_splits_network_into_connected_components(build):
    schedule = build.schedule(
        [trip("west"), trip("east"), trip("bridge", service_id="bridge")],
        [service(), service(day(1)), service(service_id="bridge")],
        make_stop_times("west", b=1, a=2)
        + make_stop_times("east", c=1, d=2, e=None)
        + make_stop_times("bridge", e=1, b=2),
    )
    assert values(network.find_daily_network_components(schedule)) == [
        (SERVICE_DATE, "a", 5, 1, True),
        (day(1), "a", 2, 1, False),
        (day(1), "c", 3, 1, True),
    ]


def test_shortest_ride_minimizes_travel_time_then_leg_count(build):
    stops = [f"s{n}" for n in range(7)]
    local_stop_times = make_stop_times(
        "stopping", **{stop: 10 * n for n, stop in enumerate(stops)}
    )
    other_stop_times = (
        make_stop_times("equal", s0=0, s2=20)
        + make_stop_times("slow", s0=0, s6=61)
        + make_stop_times("back", s0=9, x=8)
    )
    stop_times = build.schedule([], [], local_stop_times + other_stop_times).stop_times

    rides = network.compute_shortest_ride_times(
        stop_times, network.find_busiest_stop(stop_times)
    )

    expected_legs = [0, 1, 1, 2, 3, 4, 5]
    assert values(rides) == [
        (1, stop, 10 * n, expected_legs[n]) for n, stop in enumerate(stops)
    ]


def test_earliest_arrivals_allow_unlimited_transfers_but_exclude_missed_connections(
    build,
):
    hops = {
        f"hop {n}": {
            from_stop: EIGHT_AM_SECONDS + 60 * n,
            to_stop: EIGHT_AM_SECONDS + 60 * (n + 1),
        }
        for n, (from_stop, to_stop) in enumerate(pairwise("abcd"))
    }
    trips = hops | {
        "direct": {"a": EIGHT_AM_SECONDS, "d": EIGHT_AM_SECONDS + 900},
        "missed": {"b": EIGHT_AM_SECONDS + 59, "x": EIGHT_AM_SECONDS + 70},
        "inbound": {"y": EIGHT_AM_SECONDS, "a": EIGHT_AM_SECONDS},
    }
    schedule = build.schedule(
        map(trip, trips),
        [service(), service(day(1))],
        [
            stop_time
            for trip_id, times in trips.items()
            for stop_time in make_stop_times(trip_id, **times)
        ],
    )
    arrivals = network.compute_earliest_arrivals(schedule, "a")
    reachable_stops = [("b", 60), ("c", 120), ("d", 180)]
    expected = [(day(n), *stop) for n in (0, 1) for stop in reachable_stops]
    assert values(arrivals, "service_date", "stop_id", "travel_sec") == expected
