"""Tests for ride times between all pairs of stops."""

from __future__ import annotations

import re

from railgauge.operators.journeys import compute_stop_pair_ride_times
from tests.builders import arrival, day, values
from tests.inspection import get_physical_plan


def test_rides_are_preaggregated_by_duration_before_percentiles(build):
    # The last two dates fall in the same week but in different months.
    rows = [
        arrival(
            stop * offset,
            day(offset),
            100 * stop,
            stop_sequence=stop,
            stop_id=f"s{stop}",
        )
        for offset in (0, 16, 17, 75, 76)
        for stop in (0, 1, 1)
    ]
    rides = compute_stop_pair_ride_times(build.delays(*rows))
    plan = get_physical_plan(rides)
    assert not re.search(r"hashpartitioning\(.*trip_id", plan)
    assert re.search(r"partial_percentile\(.*, n#", plan)
    assert [row[1:] for row in values(rides, "month", "rides", "ride_p50_sec")] == [
        (2, 108),
        (1, 117),
        (1, 175),
        (1, 176),
    ]
