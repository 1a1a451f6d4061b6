"""Settings specific to a transit network: routes, time zone and reporting policy."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple


class DateRange(NamedTuple):
    """An inclusive date range; empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, days: int) -> DateRange:
        """Return the range of ``days`` dates ending on ``last``."""
        return cls(last - timedelta(days - 1), last)

    @property
    def days(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def dates(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(self.days)]


EMPTY_DATE_RANGE = DateRange(date(1970, 1, 2), date(1970, 1, 1))

# Default reporting period for route status, used when no delay history determines it.
STATUS_PERIOD = DateRange(date(2025, 9, 1), date(2026, 9, 5))


@dataclass(frozen=True)
class Settings:
    """All thresholds and keyword lists that affect the results."""

    time_zone: str = "America/New_York"
    # Maps each branch line to its parent route. Alerts only reference the route.
    branch_routes: Mapping[str, str] = field(
        default_factory=lambda: {"Red-A": "Red", "Red-B": "Red"}
    )

    # Arrivals further than this from schedule are assumed to be matched to the wrong trip.
    max_delay_sec: int = 3600
    # Rating thresholds: good if the first of a pair is met, warn if the second is, otherwise bad.
    # Delay thresholds are upper bounds; availability thresholds are lower bounds.
    on_time_sec: int = 60
    late_sec: int = 240
    good_availability_pct: int = 50
    fair_availability_pct: int = 20

    # Report lookback windows, ending on the latest date with delay data.
    overview_days: int = 30
    detail_days: int = 365
    schedule_sample_days: int = 30

    # Routes and start date for which alerts are stored.
    alert_routes: Sequence[str] = (
        "Red",
        "Orange",
        "Blue",
        "Green-B",
        "Green-C",
        "Green-D",
        "Green-E",
        "Mattapan",
    )
    alerts_since: date = date(2023, 1, 1)

    # Eligibility criteria for an alert to set a whole day's status.
    harmless_effects: Sequence[str] = ("ACCESSIBILITY_ISSUE", "ADDITIONAL_SERVICE")
    min_alert_hours: int = 12
    min_alert_stops: int = 3
    facility_words: Sequence[str] = ("parking", "garage")
    line_names: Sequence[str] = (
        "Orange Line",
        "Red Line",
        "Blue Line",
        "Green Line",
        "Mattapan",
    )
    header_opening_chars: int = 50

    # Effects from most to least disruptive; the first one present sets the day's status.
    effect_precedence: Sequence[str] = (
        "NO_SERVICE",
        "REDUCED_SERVICE",
        "SIGNIFICANT_DELAYS",
        "MODIFIED_SERVICE",
        "DETOUR",
        "STOP_MOVED",
        "OTHER_EFFECT",
        "UNKNOWN_EFFECT",
    )
    # Effects under which trains do not follow the published schedule, making delays meaningless.
    masking_effects: Sequence[str] = (
        "NO_SERVICE",
        "REDUCED_SERVICE",
        "MODIFIED_SERVICE",
        "DETOUR",
        "UNKNOWN_EFFECT",
    )
    # Generic effects that do not identify the type of disruption.
    catch_all_effects: Sequence[str] = ("OTHER_EFFECT", "UNKNOWN_EFFECT")

    @property
    def branched_routes(self) -> list[str]:
        """Routes on which every valid trip belongs to a branch."""
        return sorted(set(self.branch_routes.values()))

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using defaults for missing fields."""
        overrides = json.loads(text)
        if "alerts_since" in overrides:
            overrides["alerts_since"] = date.fromisoformat(overrides["alerts_since"])
        return cls(**overrides)


DEFAULTS = Settings()
