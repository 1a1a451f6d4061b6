"""Eligibility checks an alert occurrence must pass to set a day's status. No check returns null."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    make_dt_interval,
    nullif,
    struct,
    when,
)

from railgauge.functions.clock import micros_between
from railgauge.settings import Settings


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def _contains_any_phrase(text: Column, phrases: Sequence[str]) -> Column:
    if not phrases:
        return lit(False)
    return _null_as_false(text.rlike("(?i)" + "|".join(map(re.escape, phrases))))


def effect_in(effects: Sequence[str]) -> Column:
    """Return whether ``effect`` is in ``effects``; false for a null effect."""
    return _null_as_false(col("effect").isin(*effects))


def affects_trains(settings: Settings) -> Column:
    """Return false for effects that do not disrupt trains, such as a broken lift or extra service."""
    return ~effect_in(settings.harmless_effects)


def lasts_at_least(hours: int) -> Column:
    """Return whether an alert lasts at least ``hours``; false if it has no end time."""
    return _null_as_false(
        col("end") >= col("start") + make_dt_interval(hours=lit(hours))
    )


def spans_at_least(min_stops: int) -> Column:
    """Return whether an alert covers at least ``min_stops`` stops, or lists none (route-wide)."""
    return ~col("n_stops").between(1, min_stops - 1)


def is_service_alert(settings: Settings) -> Column:
    """Return false for facility notices (e.g. car parks) unless the header prefix names a line.

    A line named later in the header is usually the reason for the notice, not its subject.
    """
    header = col("header")
    prefix = header.substr(1, settings.header_opening_chars)
    return ~_contains_any_phrase(
        header, settings.facility_words
    ) | _contains_any_phrase(prefix, settings.line_names)


def eligibility_checks(settings: Settings) -> dict[str, Column]:
    """Return the four eligibility checks, keyed by their names in reports."""
    return {
        "effect_ok": affects_trains(settings),
        "duration_ok": lasts_at_least(settings.min_alert_hours),
        "scope_ok": spans_at_least(settings.min_alert_stops),
        "header_ok": is_service_alert(settings),
    }


def is_eligible(settings: Settings) -> Column:
    """Return whether an occurrence passes all four eligibility checks."""
    passed = lit(True)
    for check in eligibility_checks(settings).values():
        passed &= check
    return passed


def claim(settings: Settings) -> Column:
    """Build an occurrence's priority key. The lowest key on each day sets that day's status.

    Listed effects sort by precedence, then longest first. Unlisted effects sort last, oldest first.
    """
    precedence = list(settings.effect_precedence)
    rank = nullif(array_position(lit(precedence), col("effect")), lit(0))
    duration = micros_between(col("start"), col("end"))
    return struct(
        coalesce(rank, lit(len(precedence) + 1)).alias("place"),
        when(rank.isNotNull(), -duration).alias("brevity"),
        "start",
        "id",
        "direction_id",
        "effect",
        "header",
    )


def train_directions(alert_direction: Column) -> Column:
    """Map an alert direction to train directions: 0 to false, 1 to true, anything else to both."""
    return (
        when(alert_direction == 0, lit([False]))
        .when(alert_direction == 1, lit([True]))
        .otherwise(lit([False, True]))
    )
