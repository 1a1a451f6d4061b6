"""Tests for per-run metrics, headways and alert impact."""

from __future__ import annotations

from railgauge.operators import alert_impact, runs
from tests.builders import EIGHT_AM_SECONDS, make_alert, arrival, at, day, values


def test_trip_times_use_latest_report_per_stop(build):
    delays = build.delays(
        arrival(10),
        arrival(30),
        arrival(20, due=EIGHT_AM_SECONDS + 10),
        arrival(0, due=EIGHT_AM_SECONDS + 300, stop_sequence=63),
        arrival(90, due=EIGHT_AM_SECONDS + 600, stop_sequence=70),
        arrival(0, due=EIGHT_AM_SECONDS + 900, stop_sequence=None),
        *[arrival(trip_id="seen at one stop")] * 2,
    )
    [run] = values(runs.compute_observed_trip_times(delays))
    assert run[4:] == (3, 1, 70, 30, 90, 660)


def test_slow_segments_compare_weekly_median_to_baseline(build):
    rows = []
    for offset, delay_gain in ((0, 10), (1, 20), (7, 100)):
        rows.append(arrival(5, day(offset)))
        rows.append(arrival(5 + delay_gain, day(offset), stop_sequence=9, stop_id="z"))
    segments = runs.find_slow_segments(build.delays(*rows))
    assert values(segments, "week", "passages", "median_gain_sec", "excess_sec") == [
        (day(-4), 2, 15.0, -5.0),
        (day(3), 1, 100.0, 80.0),
    ]


def test_train_bunching_increases_expected_wait(build):
    arrivals = [arrival(delay, trip_id=f"t{n}") for n, delay in enumerate([0, 0, 600])]
    delays = build.delays(
        *arrivals, arrival(900, trip_id="t0"), arrival(service_date=day(1))
    )
    assert [row[4:] for row in values(runs.compute_headway_regularity(delays))] == [
        (2, 300.0, 600, 300.0)
    ]


def test_headways_deduplicate_trips_and_preserve_null_keys(build):
    null_timestamp = {"stop_timestamp": None}
    delays = build.delays(
        *[arrival(0), arrival(50), arrival(**null_timestamp)] * 2,
        *(arrival(delay, trip_id=None) for delay in (100, 400)),
        arrival(30, trip_id="t2", stop_id=None),
        *(arrival(trip_id=trip_id, direction_id=None) for trip_id in ("t1", "t2")),
        *(
            arrival(trip_id=trip_id, route_id="Red", **null_timestamp)
            for trip_id in ("t1", "t2")
        ),
        arrival(trip_id="t3", route_id="Red"),
        arrival(route_id="lone"),
    )
    assert {
        row[:2]: row[4:] for row in runs.compute_headway_regularity(delays).collect()
    } == {
        ("Blue", False): (1, 100.0, 100, 50.0),
        ("Blue", None): (1, 0.0, 0, None),
        ("Red", False): (1, 0.0, 0, None),
    }
    assert runs.compute_headway_regularity(build.delays()).isEmpty()


def test_alert_impact_matches_on_direction_and_half_open_interval(build):
    delays = build.delays(
        arrival(-1, day(-7)),
        arrival(0, day(-7)),
        arrival(-10),
        arrival(0),
        arrival(100, direction_id=True),
        arrival(3600),
    )
    period = {"start": at(0, 8), "end": at(0, 9)}
    alerts = build.alerts(
        make_alert(1, **period),
        make_alert(2, direction_id=1, **period),
        make_alert(3, route_id="Red", **period),
    )
    assert [
        row[4:] for row in values(alert_impact.alert_delay_impact(delays, alerts))
    ] == [
        (2, 50.0, 2, -5.0),
        (1, 100.0, 0, None),
        (0, None, 0, None),
    ]


def test_short_alerts_explain_late_arrivals_without_double_counting(build):
    delays = build.delays(
        *map(arrival, (240, 241, 1800)), arrival(300, direction_id=True)
    )
    short_alert_fields = {
        "start": at(0, 8),
        "end": at(0, 8.5),
        "direction_id": 0,
        "n_stops": 1,
    }
    alerts = build.alerts(
        make_alert(1, **short_alert_fields),
        make_alert(2, **short_alert_fields),
        make_alert(3, header="Garage full"),
    )
    counts = alert_impact.unexplained_lateness(delays, alerts)
    assert values(counts, "arrivals", "late_arrivals", "unexplained_arrivals") == [
        (4, 3, 2)
    ]
