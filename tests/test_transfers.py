"""Tests for transfer wait times at a stop served by many routes."""

from __future__ import annotations

from railgauge.operators.journeys import compute_transfer_waits
from tests.builders import SERVICE_DATE, EIGHT_AM_SECONDS, arrival, to_epoch, values

TIMETABLE_SCHEMA = """
    service_date date, stop_id string, route_id string, direction_id boolean, scheduled_epoch bigint
"""


def test_transfer_waits_are_computed_without_intermediate_files(build):
    routes = range(6)
    scheduled = [
        (
            SERVICE_DATE,
            "a",
            f"r{n}",
            False,
            to_epoch(SERVICE_DATE, EIGHT_AM_SECONDS + 60 * n),
        )
        for n in routes[1:]
    ]
    observed = [
        arrival(n, SERVICE_DATE, EIGHT_AM_SECONDS + 60 * n, route_id=f"r{n}")
        for n in routes[:-1]
    ]
    waits = compute_transfer_waits(
        build.delays(*observed * 2), build.tuples(TIMETABLE_SCHEMA, scheduled * 2)
    )

    def make_expected_row(from_route, to_route):
        gap = to_route - from_route
        metrics = (
            (1, None, None, None)
            if to_route == 5
            else (0, 60 * gap, 61 * gap, 61 * gap)
        )
        return "a", f"r{from_route}", f"r{to_route}", False, 1, *metrics

    assert values(waits) == [
        make_expected_row(from_route, to_route)
        for from_route in routes
        for to_route in routes[from_route + 1 :]
    ]
    assert waits.inputFiles() == []
