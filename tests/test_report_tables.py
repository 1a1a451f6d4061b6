"""Tests for report tables: weighted averages, trends, rankings, time series and calendars."""

from __future__ import annotations

from datetime import date

import pytest

from railgauge.operators import calendar_grid, history, series
from railgauge.settings import DateRange
from tests.builders import arrival, day, make_hourly_row, service, values

RANGES_SCHEMA = "line string, `start` date, `end` date, effect string, reason string"


def make_daily_rows(line, delays, **overrides):
    return [
        make_hourly_row(p50, 1, day(n), line=line, **overrides)
        for n, p50 in enumerate(delays)
    ]


def test_daily_trend_weights_hours_by_arrival_count_and_rounds_half_to_even(build):
    delay_history = build.history(
        make_hourly_row(60, 1),
        make_hourly_row(120, 3, hour=9),
        make_hourly_row(0.2, 1, day(-30)),
        make_hourly_row(0.3, 1, day(-30), hour=9),
        make_hourly_row(999, 1, day(-31)),
    )
    assert values(history.compute_daily_delay_trend(delay_history)) == [
        ("Blue", day(-30), 0.2, 2),
        ("Blue", day(0), 105.0, 4),
    ]


def test_report_windows_are_anchored_to_latest_date_with_delays(build):
    delay_history = build.history(
        make_hourly_row(0, 1, date(2020, 1, 1)),
        make_hourly_row(0, 1, date(2024, 11, 3)),
    )
    assert delay_history.overview_window.first == date(2024, 10, 4)
    assert delay_history.series_window.first == date(2023, 11, 4)
    assert delay_history.availability_window.first == date(2023, 11, 5)


@pytest.mark.parametrize(
    "offsets", [[], [0], [999], [0, 999], [15, 16], [300, 500, 984]]
)
def test_date_range_search_matches_full_scan(build, offsets):
    hourly_df = build.hourly(
        *(make_hourly_row(0, 1, day(offset)) for offset in offsets)
    )
    actual = history.search_date_range(lambda _: hourly_df, DateRange(day(0), day(999)))
    assert actual == history.get_date_range(hourly_df)


def test_overview_history_keeps_full_date_range_but_rejects_reads_before_window(build):
    delays = build.delays(arrival(1, day(-100)), arrival(2, day(-30)), arrival(4))
    calendar = build.schedule([], [service(day(-100)), service(day(200))]).calendar
    windows = history.find_report_windows(lambda _: delays, calendar)
    overview_history = history.build_overview_history(
        history.load_overview_delays(lambda _: delays, windows), windows
    )

    assert overview_history.availability_window == DateRange(day(-100), day(0))
    assert values(history.compute_recent_delay(overview_history)) == [
        ("Blue", 3.0, 3.0, 2)
    ]
    with pytest.raises(ValueError, match="holds no days before"):
        history.direction_delay_series(overview_history)


def test_trend_compares_halves_and_assigns_middle_day_to_second_half(build):
    trend = build.hourly(
        *make_daily_rows("a", [10, 20, 30, 40, 50]),
        *make_daily_rows("b", [0.1, 0.1, 6.0, 6.0]),
        *make_daily_rows("c", [10.1, 10.1, 4.1, 4.1]),
        *make_daily_rows("d", [1, 50, 99]),
    )
    assert values(
        history.compute_trend_change(trend), "line", "delta_sec", "trend"
    ) == [
        ("a", 25.0, "worse"),
        ("b", 5.9, "flat"),
        ("c", -6.0, "better"),
        ("d", None, None),
    ]


def test_rolling_overview_uses_trailing_31_day_window_without_lookahead(build):
    delay_history = build.history(
        make_hourly_row(10),
        make_hourly_row(40, 2, day(30)),
        make_hourly_row(70, 1, day(31)),
    )
    actual = values(
        history.build_rolling_line_overview(delay_history), "date", "delay_p50_sec"
    )
    assert actual == [(day(n), 10.0) for n in range(30)] + [
        (day(30), 30.0),
        (day(31), 50.0),
    ]


def test_masks_days_with_detours_but_not_significant_delays(build):
    detour = ("Blue", day(0), day(1), "DETOUR", "")
    status_ranges = build.tuples(
        RANGES_SCHEMA, [detour, ("Blue", day(2), day(2), "SIGNIFICANT_DELAYS", "")]
    )
    annotated_df = series.with_disruptions(
        build.hourly(*make_daily_rows("Blue", [1, 2, 3, 4])), status_ranges
    )
    actual = values(
        series.mask_disrupted(annotated_df), "service_date", "masked", "delay_p50_sec"
    )
    assert [row[1:] for row in actual] == [
        (True, None),
        (True, None),
        (False, 3.0),
        (False, 4.0),
    ]


def test_robust_bounds_ignore_outliers_and_require_five_values(build):
    masked_df = build.hourly(
        *make_daily_rows("a", [10, 20, 30, 40, 1000], delay_p90_sec=None),
        *make_daily_rows("b", [-100, -100, -100]),
        *make_daily_rows("c", [1, 2]),
        *make_daily_rows("d", [None]),
    )
    assert [
        row[2:] for row in values(series.compute_robust_delay_bounds(masked_df))
    ] == [
        (5, 6, 44, 0, 44),
        (6, -160, -40, -160, 0),
        (4, None, None, None, None),
        (0, None, None, None, None),
    ]


def test_calendar_grid_is_padded_to_start_on_sunday(build):
    delay_history = build.history(
        make_hourly_row(0, 1, date(2024, 1, 31)),
        make_hourly_row(0, 1, date(2024, 2, 5)),
    )
    cells = values(
        calendar_grid.build_calendar_grid(delay_history),
        "week_index",
        "weekday",
        "in_range",
    )
    assert cells == [(n // 7, n % 7, n >= 3) for n in range(9)]
    assert values(calendar_grid.build_month_markers(delay_history)) == [
        ("Blue", 0, "Jan"),
        ("Blue", 1, "Feb"),
    ]
