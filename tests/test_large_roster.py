"""Tests for matching events against a roster that is too large to broadcast."""

from __future__ import annotations

import pytest
from railgauge.operators import delays
from railgauge.operators.delays import (
    _split_known_rostered,
    flag_rostered,
    filter_rostered,
)
from railgauge.operators.joins import BROADCAST_LIMIT_SETTING
from railgauge.operators.schedule import group_dates_by_version, packed_roster
from tests.builders import day, event, service, trip, values, write_table
from tests.inspection import configured

TRIPS = [f"t{number:03}" for number in range(200)]


@pytest.mark.parametrize(("strays", "most_in_doubt"), [(1, 20), (1000, 1203)])
def test_joins_only_unresolved_events_to_roster_and_flags_all_correctly(
    spark, build, strays, most_in_doubt
):
    schedule = build.schedule(map(trip, TRIPS), [service()])
    events = build.events(
        *(
            event(trip_id=trip_id)
            for trip_id in [*TRIPS, None, *(f"added{n}" for n in range(strays))]
        ),
        event(0, day(1), trip_id=TRIPS[0]),
        event(trip_id=TRIPS[0]) | {"service_date": None},
    )
    with configured(spark, BROADCAST_LIMIT_SETTING, "128"):
        roster = packed_roster(schedule.trips, schedule.calendar)
        assert _split_known_rostered(events, roster)[1].count() <= most_in_doubt
        assert values(filter_rostered(events, roster), "trip_id") == TRIPS
        flags = values(flag_rostered(events, roster), "rostered")
    assert flags == [False] * (strays + 3) + [True] * len(TRIPS)


def test_date_groups_split_only_at_version_boundaries(build):
    services = [service(day(n), static_version_key=n // 2) for n in range(6)]
    calendar = build.schedule(
        [trip()], [*services, service(day(2), static_version_key=0)]
    ).calendar
    days = [day(n) for n in range(7)]
    assert group_dates_by_version(calendar, days, 2) == [days[:4], days[4:]]
    assert group_dates_by_version(calendar, days, 99) == [
        days[:2],
        days[2:4],
        days[4:6],
        days[6:],
    ]
