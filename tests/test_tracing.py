"""Tests for imputing missing arrivals and tracing knock-on delays to their origin."""

from __future__ import annotations

from railgauge.operators.knock_on import compute_knock_on_delays
from railgauge.operators.reconstruction import reconstruct_arrivals
from railgauge.operators.schedule import build_dated_timetable
from tests.builders import (
    SERVICE_DATE,
    EIGHT_AM_SECONDS,
    arrival,
    make_stop_times,
    day,
    service,
    trip,
    values,
)


def test_missing_arrivals_are_filled_or_interpolated_using_latest_schedule_version(
    build,
):
    stop_times = make_stop_times(
        version=2, a=0, b=100, c=110, d=None, e=500, f=130, g=140, h=120, i=900
    )
    trips = [
        trip(trip_id, static_version_key=version)
        for trip_id in ("t1", "unseen")
        for version in (1, 2)
    ]
    calendar = [service(static_version_key=version) for version in (1, 2)]
    schedule = build.schedule(
        trips,
        calendar,
        stop_times * 2 + make_stop_times(old=0) + make_stop_times("unseen", a=0),
    )
    delays = build.delays(
        *(arrival(delay, SERVICE_DATE, 100, stop_sequence=2) for delay in (-50, 0, 0)),
        arrival(-10, SERVICE_DATE, 130, stop_sequence=6),
        arrival(70, SERVICE_DATE, 120, stop_sequence=8),
    )
    reconstructed = reconstruct_arrivals(delays, build_dated_timetable(schedule))
    assert values(reconstructed, "stop_id", "source", "delay_sec") == [
        ("a", "carried", 0),
        ("b", "observed", 0),
        ("c", "interpolated", -4),
        ("e", "interpolated", -10),
        ("f", "observed", -10),
        ("g", "interpolated", -10),
        ("h", "observed", 70),
        ("i", "carried", 70),
    ]


def make_observation(trip_id, stop_sequence, offset_sec, delay=300):
    stop_fields = {"stop_sequence": stop_sequence, "stop_id": f"s{stop_sequence}"}
    return arrival(
        delay,
        SERVICE_DATE,
        EIGHT_AM_SECONDS + offset_sec - delay,
        trip_id=trip_id,
        **stop_fields,
    )


def test_delay_is_attributed_to_same_trip_before_preceding_train(build):
    delays = build.delays(
        *[make_observation("origin", 1, 0)] * 2,
        make_observation("origin", 2, 100),
        make_observation("behind", 1, 50, delay=240),
        make_observation("behind", 2, 1000),
        make_observation("after a punctual train", 1, 60),
        make_observation("after a punctual train", 2, 1010),
        make_observation("too far behind", 2, 1911),
        make_observation("simultaneous", 2, 1911, delay=400),
        make_observation("behind both", 2, 1912),
    )
    assert values(
        compute_knock_on_delays(delays),
        "trip_id",
        "arrivals",
        "runs",
        "total_delay_sec",
    ) == [
        ("after a punctual train", 2, 1, 600),
        ("origin", 3, 2, 900),
        ("simultaneous", 2, 2, 700),
        ("too far behind", 1, 1, 300),
    ]


def test_long_delay_chain_resolves_to_single_origin(build):
    delays = build.delays(*(make_observation(f"t{n}", 1, n) for n in range(5000)))
    assert values(compute_knock_on_delays(delays), "trip_id", "runs") == [("t0", 5000)]


def test_delay_chains_are_computed_per_direction_without_intermediate_files(build):
    chain = [make_observation(f"t{n}", 1, n) for n in range(50)]
    opposite_chain = [row | {"direction_id": True} for row in chain[1:]]
    origins = compute_knock_on_delays(
        build.delays(*chain, *opposite_chain, arrival(0, day(1)))
    )
    assert values(origins, "trip_id", "runs") == [("t0", 50), ("t1", 49)]
    assert origins.inputFiles() == []
