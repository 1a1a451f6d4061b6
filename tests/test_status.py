"""Tests for daily status, disruption periods and availability."""

from __future__ import annotations

from railgauge.operators import availability, status
from railgauge.settings import DateRange, Settings
from tests.builders import make_alert, at, day, make_hourly_row, values

BLUE_ONLY = Settings(alert_routes=["Blue"])
FIVE_DAYS = DateRange(day(0), day(4))


def get_daily_values(build, column, *alerts):
    daily_status = status.daily_status(build.alerts(*alerts), FIVE_DAYS, BLUE_ONLY)
    return [value for _, value in values(daily_status, "date", column)]


def test_alert_ending_at_midnight_does_not_affect_next_day(build):
    alerts = make_alert(1, start=at(0, 12), end=at(1)), make_alert(
        2, start=at(2, 12), end=at(3, 0.01)
    )
    assert get_daily_values(build, "effect", *alerts) == [
        "DETOUR",
        None,
        "DETOUR",
        "DETOUR",
        None,
    ]


def test_alerts_are_ranked_by_effect_precedence_then_duration(build):
    assert get_daily_values(
        build,
        "reason",
        make_alert(1, start=at(-20), end=at(3), header="long detour"),
        make_alert(2, start=at(0), end=at(4), header="short detour"),
        make_alert(3, start=at(1), end=at(2), header="closure", effect="NO_SERVICE"),
    ) == ["long detour", "closure", "long detour", "short detour", None]


def test_unlisted_effects_resolve_to_oldest_alert_even_if_effect_is_null(build):
    assert get_daily_values(
        build,
        "effect",
        make_alert(1, start=at(-1), end=at(1), effect=None),
        make_alert(2, start=at(0), end=at(3), effect="SOMETHING_NEW"),
    ) == [None, "SOMETHING_NEW", "SOMETHING_NEW", None, None]


def test_ranges_split_on_normal_day_or_effect_change_but_not_reason_change(build):
    statuses = [
        ("DETOUR", "a"),
        ("DETOUR", "bbb"),
        ("DETOUR", "aaa"),
        (None, "x"),
        ("DETOUR", None),
    ]
    rows = [
        ("Blue", day(n), *pair)
        for n, pair in enumerate([*statuses, ("NO_SERVICE", "c")])
    ]
    daily_status = build.tuples(
        "route_id string, date date, effect string, reason string", rows
    )
    assert values(status.build_status_ranges(daily_status)) == [
        ("Blue", day(0), day(2), 3, "DETOUR", "bbb"),
        ("Blue", day(4), day(4), 1, "DETOUR", None),
        ("Blue", day(5), day(5), 1, "NO_SERVICE", "c"),
    ]


def test_digest_counts_all_periods_and_includes_routes_without_disruptions(build):
    alerts = build.alerts(
        *(make_alert(n, start=at(n), end=at(n + 1), header=None) for n in (0, 2, 4))
    )
    ranges = status.build_status_ranges(status.resolve_daily_effects(alerts, FIVE_DAYS))
    digest = status.build_status_digest(
        ranges, Settings(alert_routes=["Blue", "Red"]), listed=2
    )
    assert values(digest, "route_id", "position", "period_count", "reason") == [
        ("Blue", 1, 3, ""),
        ("Blue", 2, 3, ""),
        ("Red", 0, 0, None),
    ]


def test_branches_inherit_route_alerts_over_trailing_year(build):
    history = build.history(
        make_hourly_row(0, service_date=day(-400), line="Red-A"),
        make_hourly_row(0, line="Red-B"),
        make_hourly_row(0, line="Ferry"),
        make_hourly_row(0, service_date=day(50), line="Red"),
    )
    alerts = build.alerts(
        make_alert(
            1,
            route_id="Red",
            start=at(-370),
            end=at(-367),
            header="the fuller, older reason",
        ),
        make_alert(2, route_id="Red", start=at(-367), end=at(-360), header="newer"),
    )
    assert values(status.build_line_status_ranges(history, alerts)) == [
        (line, day(-364), day(-361), 4, "DETOUR", "the fuller, older reason")
        for line in ("Red-A", "Red-B")
    ]
    assert values(status.compute_line_availability(history, alerts)) == [
        ("Ferry", 365, 365, 0, 100.0),
        ("Red-A", 365, 361, 4, 98.9),
        ("Red-B", 365, 361, 4, 98.9),
    ]


def test_stricter_eligibility_thresholds_increase_availability(build):
    alerts = build.alerts(
        make_alert(1, end=at(0, 2)), make_alert(2, start=at(1), end=at(3), n_stops=1)
    )
    sweep = availability.sweep_availability_policies(
        alerts, FIVE_DAYS, (1, 12), (1, 3), BLUE_ONLY
    )
    assert values(
        sweep, "min_hours", "min_stops", "eligible_alerts", "availability_pct"
    ) == [
        (1, 1, 2, 40.0),
        (1, 3, 1, 80.0),
        (12, 1, 1, 60.0),
        (12, 3, 0, 100.0),
    ]


def test_disrupted_time_counts_overlaps_once_and_splits_at_month_boundary(build):
    alerts = build.alerts(
        make_alert(1, start=at(16, 12), end=at(17, 3)),
        make_alert(2, start=at(16, 18), end=at(17, 6)),
    )
    monthly_availability = availability.compute_monthly_availability(
        alerts, DateRange(day(15), day(17)), BLUE_ONLY
    )
    assert [row[2:] for row in values(monthly_availability)] == [
        (2, 1, 12 * 3600, 50.0, 75.0),
        (1, 0, 6 * 3600, 0.0, 75.0),
    ]


def test_advance_status_only_uses_snapshots_published_before_midnight(build):
    snapshots = build.snapshots(
        make_alert(1, start=at(0), end=at(2), stamp=at(0)),
        make_alert(2, start=at(2), end=at(3)),
        make_alert(2, start=at(2), end=at(3), stamp=at(2, 9), effect="NO_SERVICE"),
        make_alert(3, start=at(3), end=at(4)),
        make_alert(3, start=at(3), end=at(4), stamp=None, stop_id="a"),
    )
    outcomes = availability.compare_advance_and_final_status(
        snapshots, FIVE_DAYS, BLUE_ONLY
    )
    assert [outcome for _, outcome in values(outcomes, "date", "outcome")] == [
        "unannounced",
        "announced",
        "changed",
        "withdrawn",
        "normal",
    ]
