"""Tests for reconstructing missing arrivals across multiple runs."""

from __future__ import annotations

import datetime
import re

from railgauge.operators.reconstruction import reconstruct_arrivals
from tests.builders import SERVICE_DATE, arrival, day, to_epoch, values
from tests.inspection import get_physical_plan

TIMETABLE_SCHEMA = """
    service_date date, trip_id string, stop_sequence int, static_version_key bigint,
    line string, stop_id string, scheduled_epoch bigint
"""


def test_reconstructs_runs_independently_without_aggregates_or_windows(build):
    sequences = -(2**31), 0, 2**31 - 1
    timetable = [
        (date, f"t{trip_index}", sequence, 1, "Blue", "a", to_epoch(date, 0))
        for date in (SERVICE_DATE, day(1))
        for trip_index in range(10)
        for sequence in sequences
    ]
    delays = build.delays(
        *(
            arrival(n, SERVICE_DATE, 0, trip_id=f"t{n}", stop_sequence=sequences[n % 3])
            for n in range(8)
        ),
        arrival(99, SERVICE_DATE, 0, trip_id="t8", stop_sequence=5),
        arrival(99, day(2), 0),
    )
    result_df = reconstruct_arrivals(
        delays, build.tuples(TIMETABLE_SCHEMA, timetable * 2)
    )
    assert not re.search("Aggregate|Window", get_physical_plan(result_df))
    assert values(result_df, "trip_id", "delay_sec") == sorted(
        [(f"t{n}", n) for n in range(8)] * 3
    )


def test_shuffled_rows_include_grouping_key_once(build):
    timetable = build.tuples(
        TIMETABLE_SCHEMA,
        [(SERVICE_DATE, "t1", 1, 1, "Blue", "a", to_epoch(SERVICE_DATE, 0))],
    )
    plan = get_physical_plan(reconstruct_arrivals(build.delays(arrival()), timetable))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    assert [columns.count("share") for columns in shuffle_inputs] == [1, 1]


def test_preserves_arrival_timestamps_with_extreme_dates_and_nulls(build):
    dates = None, datetime.date(1969, 12, 30), datetime.date(2100, 1, 1)
    scheduled_epochs = {1: -100, 2: 0, 3: None, 4: 100, 5: 200, None: 300}
    timetable_rows = [
        (service_date, "t1", sequence, 1, None, None, scheduled_epoch)
        for service_date in dates
        for sequence, scheduled_epoch in scheduled_epochs.items()
    ]
    observations = [(1, -90), (1, -95), (2, None), (3, 50), (4, 131), (None, 0)]
    arrival_rows = [
        (service_date, "t1", *observation)
        for service_date in dates
        for observation in observations
    ]
    schema = (
        "service_date date, trip_id string, stop_sequence int, stop_timestamp bigint"
    )
    delays = build.tuples(schema, arrival_rows * 2)
    timetable = build.tuples(TIMETABLE_SCHEMA, timetable_rows * 2)

    expected_arrivals = [
        ("observed", -90),
        ("interpolated", 20),
        ("observed", 131),
        ("carried", 231),
    ]
    result_df = reconstruct_arrivals(delays, timetable)
    assert values(result_df, "service_date", "source", "arrival_epoch") == [
        (service_date, *row)
        for service_date in dates
        for row in sorted(expected_arrivals)
    ]
    assert reconstruct_arrivals(build.delays(), timetable).isEmpty()
