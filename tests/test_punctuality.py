"""Tests for delay analyses against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from railgauge.models.end_delay import end_delay_model
from railgauge.operators import punctuality, runs, series
from railgauge.operators.history import direction_delay_series
from railgauge.operators.journeys import (
    compute_stop_pair_ride_times,
    compute_transfer_waits,
)
from railgauge.operators.schedule import build_dated_timetable
from railgauge.operators.status import build_line_status_ranges
from railgauge.streaming.events import SlidingDelays
from tests.builders import (
    EIGHT_AM_SECONDS,
    make_alert,
    arrival,
    at,
    make_stop_times,
    day,
    to_epoch,
    make_hourly_row,
    service,
    trip,
    values,
)

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def run(trip_id, start_delay, end_delay, service_date=day(0), last_sequence=2):
    """Build the first and last arrival rows of a run, scheduled ten minutes apart."""
    last_arrival = arrival(
        end_delay, service_date, EIGHT_AM_SECONDS + 600, stop_sequence=last_sequence
    )
    return [
        row | {"trip_id": trip_id}
        for row in (arrival(start_delay, service_date), last_arrival)
    ]


def build_annotated_series(build, rows, *alerts):
    history = build.history(*rows)
    status_ranges = build_line_status_ranges(history, build.alerts(*alerts))
    return series.with_disruptions(direction_delay_series(history), status_ranges)


def test_rollup_classifies_boundary_delays_and_aggregates_all_levels(build):
    arrivals = [
        *(arrival(delay) for delay in (60, 61, 240)),
        arrival(243, direction_id=True),
        arrival(-4, day(17)),
        arrival(999, line="Red"),
    ]
    assert values(punctuality.build_punctuality_rollup(build.delays(*arrivals))) == [
        ("all", None, None, None, 5, 2, 2, 1, 120),
        ("line", None, "Blue", None, 5, 2, 2, 1, 120),
        ("month", JANUARY, None, None, 4, 1, 2, 1, 151),
        ("month", FEBRUARY, None, None, 1, 1, 0, 0, -4),
        ("month_line", JANUARY, "Blue", None, 4, 1, 2, 1, 151),
        ("month_line", FEBRUARY, "Blue", None, 1, 1, 0, 0, -4),
        ("month_line_direction", JANUARY, "Blue", False, 3, 1, 2, 0, 361 / 3),
        ("month_line_direction", JANUARY, "Blue", True, 1, 0, 0, 1, 243),
        ("month_line_direction", FEBRUARY, "Blue", False, 1, 1, 0, 0, -4),
    ]


def test_stop_ranking_breaks_p90_ties_by_stop_id(build):
    arrivals = [
        arrival(0, stop_id="b"),
        arrival(300, stop_id="b", route_id="Orange"),
        arrival(270, stop_id="a"),
        arrival(240, stop_id="c"),
        arrival(999, stop_id=None),
    ]
    assert values(punctuality.rank_stops_by_delay(build.delays(*arrivals))) == [
        ("a", 1, 1, 270, 270, 100, 1),
        ("b", 2, 2, 150, 270, 50, 2),
        ("c", 1, 1, 240, 240, 0, 3),
    ]


def test_aggregates_delays_by_status_across_days(build):
    status_rows = [
        ("Blue", day(0), None),
        ("Blue", day(1), None),
        ("Blue", day(2), "DETOUR"),
    ]
    status = build.tuples("route_id string, date date, effect string", status_rows)
    arrivals = [
        arrival(delay, day(n)) for delay, n in [(0, 0), (240, 1), (241, 2), (999, 3)]
    ]
    assert values(
        punctuality.compute_delay_by_status(build.delays(*arrivals), status)
    ) == [
        ("Blue", "DETOUR", 1, 1, 241, 241, 100),
        ("Blue", "NORMAL", 2, 2, 120, 216, 0),
    ]


def test_weighted_hourly_percentiles_differ_from_pooled_percentiles(build):
    # Hour 8 has three arrivals with p50 = 10 and p90 = 18; hour 9 has one with a delay of 100.
    arrivals = [
        arrival(0),
        arrival(10),
        arrival(20),
        arrival(100, due=EIGHT_AM_SECONDS + 3600),
    ]
    assert values(punctuality.audit_blend_error(build.delays(*arrivals))) == [
        ("Blue", JANUARY, 4, 15, 76, 32.5, 38.5, 17.5, -37.5)
    ]


def test_trip_ranking_breaks_delay_ties_by_date_then_trip_id(build):
    arrivals = [
        *run("z", 1, 500),
        *run("b", 2, 500, day(1)),
        *run("a", 3, 500, day(1)),
        *run("early", 4, -9, day(17)),
    ]
    trip_times = runs.compute_observed_trip_times(build.delays(*arrivals))
    most_delayed_trips = runs.find_most_delayed_trips(
        trip_times, build.alerts(make_alert()), per_month=2
    )
    assert values(
        most_delayed_trips, "month", "rank", "trip_id", "start_delay_sec", "effect"
    ) == [
        (JANUARY, 1, "z", 1, "DETOUR"),
        (JANUARY, 2, "a", 3, None),
        (FEBRUARY, 1, "early", 4, None),
    ]


def test_trip_time_comparison_uses_only_recent_complete_runs(build):
    dates = [day(n) for n in (0, -1, -30, -31)]
    schedule = build.schedule(
        [trip()],
        map(service, dates),
        make_stop_times(a=EIGHT_AM_SECONDS, b=None, c=EIGHT_AM_SECONDS + 600),
    )
    arrivals = [
        *run("t1", 0, 100, day(0), 3),
        *run("t1", 0, 900, day(-1), 2),
        *run("t1", 50, 50, day(-30), 3),
        *run("t1", 0, 900, day(-31), 3),
    ]
    trip_times = runs.compute_observed_trip_times(build.delays(*arrivals))
    history = build.history(make_hourly_row(30, delay_p90_sec=80))
    assert values(runs.compare_trip_time_estimates(history, trip_times, schedule)) == [
        ("Blue", 630, 680, 2, 650, 690)
    ]


def test_end_delay_regression_trains_on_older_runs_and_evaluates_on_recent_runs(build):
    arrivals = [
        *run("a", 0, 10, day(-31)),
        *run("b", 10, 30, day(-31)),
        *run("c", 20, 56, day(-30)),
        *run("d", 5, 20),
    ]
    [model_summary] = values(
        end_delay_model(runs.compute_observed_trip_times(build.delays(*arrivals)))
    )
    assert model_summary[:4] == ("Blue", False, 2, 2)
    assert model_summary[4:] == pytest.approx((10, 2, (6 + 0) / 2, (36 + 15) / 2))


def test_detects_spikes_above_upper_bound_regardless_of_masking(build):
    # Nearly all values are 100, so the bounds are 100 +/- 60 of padding.
    p90_by_offset = {0: 900, -1: 161, -2: 160}
    rows = [
        make_hourly_row(100, 1, day(n), delay_p90_sec=p90_by_offset.get(n, 100))
        for n in range(-99, 1)
    ]
    spikes = series.find_delay_spike_days(
        build_annotated_series(build, rows, make_alert())
    )
    assert values(spikes, "service_date", "upper_sec", "effect", "lines_spiking") == [
        (day(-1), 160, None, 1),
        (day(0), 160, "DETOUR", 1),
    ]


def test_weekday_hour_profile_excludes_only_masked_days(build):
    rows = [
        make_hourly_row(999),
        make_hourly_row(10, 3, day(-7)),
        make_hourly_row(30, 1, day(-14)),
    ]
    rows.append(make_hourly_row(5, 1, day(3)))
    delay_alert = make_alert(2, effect="SIGNIFICANT_DELAYS", start=at(-7), end=at(-6))
    masked_df = series.mask_disrupted(
        build_annotated_series(build, rows, make_alert(), delay_alert)
    )
    assert values(
        series.build_weekday_hour_profile(build.hourly(*rows), masked_df)
    ) == [
        ("Blue", False, 0, 8, 1, 1, 5, 5),
        ("Blue", False, 4, 8, 2, 4, 15, 15),
    ]


def test_sliding_window_includes_start_and_excludes_end(spark, build, tmp_path):
    table = SlidingDelays(spark, str(tmp_path))
    table.merge(build.delays(arrival(0)), 0)
    table.merge(build.delays(arrival(241, due=EIGHT_AM_SECONDS - 242)), 1)
    eight_am_epoch = to_epoch(day(0), EIGHT_AM_SECONDS)
    assert values(table.read().drop("line")) == [
        (eight_am_epoch - 3600, 1, 1, 241, 241),
        (eight_am_epoch - 2700, 2, 1, 120.5, 241),
        (eight_am_epoch - 1800, 2, 1, 120.5, 241),
        (eight_am_epoch - 900, 2, 1, 120.5, 241),
        (eight_am_epoch, 1, 0, 0, 0),
    ]


def test_ride_times_pair_distinct_stops_using_latest_reports(build):
    arrivals = [
        arrival(0),
        arrival(20),
        arrival(150, due=EIGHT_AM_SECONDS + 100, stop_sequence=2, stop_id="b"),
        arrival(0, due=EIGHT_AM_SECONDS + 200, stop_sequence=3, stop_id="c"),
        arrival(0, due=EIGHT_AM_SECONDS + 300, stop_sequence=4, stop_id="a"),
    ]
    rides = compute_stop_pair_ride_times(build.delays(*arrivals))
    assert values(
        rides, "from_stop_id", "to_stop_id", "planned_p50_sec", "ride_p50_sec"
    ) == [
        ("a", "b", 100, 230),
        ("a", "c", 200, 180),
        ("b", "a", 200, 50),
        ("c", "a", 100, 100),
    ]


def test_transfer_waits_handle_missed_connections_and_stranded_riders(build):
    orange_route = {"route_id": "Orange"}
    schedule = build.schedule(
        [trip("o1", **orange_route), trip("o2", **orange_route)],
        [service(**orange_route)],
        make_stop_times("o1", a=EIGHT_AM_SECONDS + 60)
        + make_stop_times("o2", a=EIGHT_AM_SECONDS + 600),
    )
    arrivals = [
        *(
            arrival(
                0, due=EIGHT_AM_SECONDS + offset, trip_id=f"o{offset}", **orange_route
            )
            for offset in (60, 600)
        ),
        *[arrival(60, trip_id="just in time")] * 2,
        arrival(100, trip_id="misses one"),
        arrival(1, due=EIGHT_AM_SECONDS + 600, trip_id="stranded"),
        arrival(0, due=EIGHT_AM_SECONDS + 601, trip_id="no connection planned"),
    ]
    assert values(
        compute_transfer_waits(build.delays(*arrivals), build_dated_timetable(schedule))
    ) == [("a", "Blue", "Orange", False, 3, 1, 60, 250, 450)]
