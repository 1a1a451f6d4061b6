"""Tests for time zone transitions of any size and at any time of day."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import pytest

from railgauge.operators.clock_audit import audit_clock_changes
from railgauge.operators.instants import with_scheduled_epoch
from tests.builders import make_stop_times, service, trip, values


def reference_epoch(day, seconds, zone):
    local_time = datetime.combine(day, time(), zone) + timedelta(seconds=seconds)
    old_offset_epoch, new_offset_epoch = (
        int(local_time.replace(fold=fold).timestamp()) for fold in (0, 1)
    )
    if old_offset_epoch <= new_offset_epoch:
        return old_offset_epoch if old_offset_epoch == new_offset_epoch else None
    candidate_epochs = range(
        new_offset_epoch - new_offset_epoch % 60, old_offset_epoch + 1, 60
    )
    return next(
        epoch
        for epoch in candidate_epochs
        if datetime.fromtimestamp(epoch, zone) > local_time
    )


@pytest.mark.parametrize(
    "name",
    "Australia/Lord_Howe Pacific/Chatham Antarctica/Troll Pacific/Apia Asia/Kathmandu".split(),
)
def test_scheduled_epoch_matches_zoneinfo_around_transitions(build, name):
    zone = ZoneInfo(name)

    def get_utc_offset(day):
        return datetime.combine(day, time(), zone).utcoffset()

    years = 1700, 1985, 2011, 2026, 2099, 2500, 7777
    days = [date(year, 1, 2) + timedelta(n) for year in years for n in range(366)]
    transition_days = [
        day
        for day in days
        if get_utc_offset(day - timedelta(1)) != get_utc_offset(day + timedelta(1))
    ]
    seconds = [
        quarter_hour * 900 + delta
        for quarter_hour in range(-4, 112)
        for delta in (-1, 0)
    ]
    rows = sorted(
        {(day, second) for day in transition_days + days[::100] for second in seconds}
    )
    times = build.tuples("service_date date, seconds long", rows)
    expected = [(*row, reference_epoch(*row, zone)) for row in rows]
    assert (
        transition_days
        and values(with_scheduled_epoch(times, "seconds", name)) == expected
    )


def test_half_hour_dst_change_skips_repeats_or_shifts_stop_times(build):
    dst_end = date(2026, 4, 5)
    dst_start = date(2026, 10, 4)
    stop_times = (
        make_stop_times(a=5399, b=5400, c=7200, d=8999, e=9000, f=None, g=2**62) * 2
    )
    calendar = [service(day) for day in (dst_end, dst_end, date(2026, 7, 1), dst_start)]
    audit = audit_clock_changes(
        build.schedule([trip()], calendar, stop_times), ["Australia/Lord_Howe"]
    )
    assert values(audit, "service_date", "arrival_time", "kind", "shift_sec") == [
        (dst_end, 5400, "repeated", None),
        *((dst_end, second, "shifted", 1800) for second in (7200, 8999, 9000)),
        (dst_start, 7200, "skipped", 0),
        (dst_start, 8999, "skipped", -1799),
        (dst_start, 9000, "shifted", -1800),
    ]


def test_day_starts_at_transition_when_midnight_is_skipped(build):
    schedule = build.schedule(
        [trip()], [service(date(2026, 9, 6))], make_stop_times(a=0, b=3600)
    )
    audit = audit_clock_changes(schedule, ["America/Santiago", "UTC"])
    assert values(audit, "kind", "shift_sec") == [("shifted", -3600), ("skipped", 0)]
