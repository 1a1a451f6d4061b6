"""Tests for column expressions: times, dates, exact arithmetic and display formatting."""

from __future__ import annotations

from datetime import date, datetime
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import bit_count, bit_or, col, lit

from railgauge.functions import arithmetic, bitsets, clock, dates, display
from railgauge.operators.instants import with_scheduled_epoch
from railgauge.settings import DEFAULTS, EMPTY_DATE_RANGE, DateRange, Settings
from tests.builders import values


@pytest.fixture
def apply(build):
    """Return a helper that applies a column function and collects the results in input order."""

    def evaluate(column_fn, data_type, inputs):
        df = build.tuples(f"position int, x {data_type}", enumerate(inputs))
        return [
            y for _, y in values(df.select("position", column_fn(col("x")).alias("y")))
        ]

    return evaluate


def test_scheduled_epoch_across_dst_transitions(build):
    expected = [
        (date(2024, 1, 15), None, None),
        (date(2024, 1, 15), 28800, 1705323600),
        (date(2024, 1, 15), 90000, 1705384800),
        (date(2024, 1, 15), 2**63 - 1, None),
        (date(2024, 3, 9), 95400, 1710054000),
        (date(2024, 3, 10), 9000, 1710054000),
        (date(2024, 3, 10), 28800, 1710072000),
        (date(2024, 11, 3), 3599, 1730609999),
        (date(2024, 11, 3), 3600, None),
        (date(2024, 11, 3), 7199, None),
        (date(2024, 11, 3), 7200, 1730617200),
    ]
    times = build.tuples(
        "service_date date, seconds long", [row[:2] for row in expected]
    )
    assert (
        values(with_scheduled_epoch(times, "seconds", "America/New_York")) == expected
    )


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Europe/Berlin", "America/Santiago"]
)
def test_scheduled_epoch_matches_pandas_over_full_year(build, zone):
    rows = [
        (date(year, 1, 1), s)
        for year in (1967, 2025)
        for s in range(0, 365 * 86400, 1500)
    ]
    local_times = pd.DatetimeIndex(
        [pd.Timestamp(year_start) + pd.Timedelta(seconds=s) for year_start, s in rows]
    )
    instants = local_times.tz_localize(
        zone, nonexistent="shift_forward", ambiguous="NaT"
    )
    expected = [
        None if pd.isna(instant) else int(instant.timestamp()) for instant in instants
    ]

    times = build.tuples("service_date date, seconds long", rows)
    assert [
        row[2] for row in values(with_scheduled_epoch(times, "seconds", zone))
    ] == expected


def test_scheduled_hour_wraps_around_midnight(apply):
    assert apply(clock.scheduled_hour, "long", [0, 86399, 90600, -1]) == [0, 23, 1, 23]


def test_wall_clock_durations_ignore_session_time_zone(apply):
    def micros_since_midnight(timestamp):
        return clock.micros_between(clock.midnight(date(2026, 3, 8)), timestamp)

    timestamps = [datetime(2026, 3, 8, 2, 30, 0, 1), datetime(2026, 3, 9)]
    assert apply(micros_since_midnight, "timestamp_ntz", timestamps) == [
        9000 * 10**6 + 1,
        86400 * 10**6,
    ]


def test_date_from_number_returns_null_for_invalid_dates(apply):
    numbers = [20240229, 20230229, 20241301, 240101, 0, -20240101]
    assert (
        apply(dates.date_from_number, "int", numbers)
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_reversed_date_range_is_empty(spark):
    assert spark.range(1).select(dates.explode_date_range(*EMPTY_DATE_RANGE)).isEmpty()
    assert EMPTY_DATE_RANGE.dates() == []
    assert DateRange.ending(date(2024, 11, 3), 31).first == date(2024, 10, 4)


@pytest.mark.parametrize("denominator", [2, 10, 2 * 10**15])
def test_division_rounds_exact_halves_to_even(apply, denominator):
    numerators = [
        k * denominator // 2 + delta for k in range(-7, 8) for delta in (-1, 0, 1)
    ]
    actual = apply(
        lambda x: arithmetic.nearest_div(x, lit(denominator)), "long", numerators
    )
    assert actual == [
        round(Fraction(numerator, denominator)) for numerator in numerators
    ]


def test_floor_and_ceiling_division_of_negative_numbers(apply):
    assert apply(lambda x: arithmetic.floor_div(x, 10), "long", [-11, -10, 9]) == [
        -2,
        -1,
        0,
    ]
    assert apply(lambda x: arithmetic.ceil_div(x, 10), "long", [-11, -10, 9]) == [
        -1,
        -1,
        1,
    ]


def test_bitset_members_do_not_collide(build):
    members = [-(2**31), -65, -64, -1, 0, 63, 64, 2**31 - 1]
    x = col("x")
    block_counts = (
        build.tuples("x int", [(member,) for member in members * 2])
        .groupBy(bitsets.block_index(x))
        .agg(bit_count(bit_or(bitsets.bit_mask(x))).alias("members"))
    )
    assert sum(values(block_counts, "members")) == len(members)


def test_display_formatting(apply):
    delays = apply(display.delay_text, "double", [90.0, 9.0, -9.0, -0.1, 0.0, None])
    durations = apply(display.duration_text, "double", [2070.0, 2069.0, None])
    assert delays == ["+1.5 min", "+0.2 min", "-0.2 min", "-0.0 min", "+0.0 min", "—"]
    assert durations == ["35 min", "34 min", "—"]
    assert apply(display.percent_text, "double", [98.9, 100.0, 0.0]) == [
        "98.9%",
        "100.0%",
        "0.0%",
    ]
    assert apply(display.count_text, "long", [999, 1234567]) == ["999", "1,234,567"]
    assert apply(display.date_text, "date", [date(2024, 3, 5)]) == ["Mar 5, 24"]


def test_rating_thresholds_are_inclusive(apply):
    expected = ["good", "warn", "bad", "neutral"]
    delays = [60.0, 240.0, 240.1, None]
    percentages = [50.0, 20.0, 19.9, None]
    assert (
        apply(lambda x: display.delay_tone(x, DEFAULTS), "double", delays) == expected
    )
    assert (
        apply(lambda x: display.availability_tone(x, DEFAULTS), "double", percentages)
        == expected
    )


def test_settings_are_overridden_from_json():
    settings = Settings.from_json(
        '{"alerts_since": "2024-02-01", "branch_routes": {"U1a": "U1"}}'
    )
    assert settings.alerts_since == date(2024, 2, 1)
    assert settings.branched_routes == ["U1"]
    assert settings.min_alert_hours == DEFAULTS.min_alert_hours
