"""Convert wall-clock times to epoch seconds with a range join on time zone offset transitions.

A transition can shift the offset by any amount at any time of day. The lookup table starts before
the earliest transition in any zone and extends through a full Gregorian cycle of recurring rules,
so it can resolve any timestamp. It has about 4,000 rows per zone, regardless of the input data.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import cache
from itertools import pairwise
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from railgauge.functions.clock import DAY, scheduled_wall_second

_MIN_EPOCH = int(datetime(1840, 1, 1, tzinfo=UTC).timestamp())
# From this point on, every zone follows an annual rule and the calendar repeats every 400 years.
_RECURRING_RULES_EPOCH = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp())
_GREGORIAN_CYCLE_SEC = 146_097 * DAY
# No zone has had two transitions within this interval.
_PROBE_STEP_SEC = 3 * DAY
# The range join uses bins of 2 ** _SPAN_BITS seconds, a little over three months.
_SPAN_BITS = 23


def _iter_offset_transitions(zone: ZoneInfo) -> Iterator[tuple[int, int, int]]:
    """Yield (epoch, offset before, offset after) per transition, starting with a no-op sentinel."""

    def get_utc_offset(epoch: int) -> int:
        return int(datetime.fromtimestamp(epoch, zone).utcoffset().total_seconds())

    before = get_utc_offset(_MIN_EPOCH)
    yield _MIN_EPOCH - before, before, before
    for epoch in range(
        _MIN_EPOCH,
        _RECURRING_RULES_EPOCH + _GREGORIAN_CYCLE_SEC + 2 * _PROBE_STEP_SEC,
        _PROBE_STEP_SEC,
    ):
        if (after := get_utc_offset(epoch)) != before:
            search_range = range(epoch - _PROBE_STEP_SEC, epoch + 1)
            index = bisect_left(
                search_range, True, key=lambda ts: get_utc_offset(ts) != before
            )
            yield search_range[index], before, after
            before = after


@cache
def clock_changes(zone: str) -> pa.Table:
    """Build a zone's lookup table, with one row per transition and ``span`` bin it applies to.

    Wall-clock times from ``first`` to ``steady_from`` are skipped or repeated by the transition.
    From ``steady_from`` to ``end``, the UTC offset is ``after`` seconds.
    """
    transitions = list(_iter_offset_transitions(ZoneInfo(zone)))
    bounds = [epoch + min(offsets) for epoch, *offsets in transitions] + [
        _RECURRING_RULES_EPOCH + _GREGORIAN_CYCLE_SEC
    ]
    rows = [
        (span, start, epoch + max(before, after), end, epoch, before, after)
        for (epoch, before, after), (start, end) in zip(
            transitions, pairwise(bounds), strict=True
        )
        for span in range(start >> _SPAN_BITS, (end >> _SPAN_BITS) + 1)
    ]
    names = "span", "first", "steady_from", "end", "instant", "before", "after"
    return pa.table(
        {f"_{name}": column for name, column in zip(names, zip(*rows), strict=True)}
    )


def resolve_wall_time(
    df: DataFrame, wall_second: Column, zones: str | Sequence[str]
) -> DataFrame:
    """Add a ``reading`` struct that resolves a wall-clock second to epoch seconds.

    ``zones`` is either a single time zone or the possible values of the ``zone`` column.

    For a nonexistent (``skipped``) time, ``epoch`` is the transition instant. For an ambiguous
    time, it is null and ``first_epoch`` is the earlier occurrence. No time is skipped or repeated
    in the preceding ``steady_since`` seconds or the following ``steady_for`` seconds.
    """
    spark = df.sparkSession
    conditions = ["_span = _own_span", "_time >= _first", "_time < _end"]
    if isinstance(zones, str):
        lookup = clock_changes(zones)
    else:
        tables = {zone: clock_changes(zone) for zone in zones}
        tagged = (
            tbl.append_column("_zone", pa.repeat(z, len(tbl)))
            for z, tbl in tables.items()
        )
        lookup = pa.concat_tables(tagged)
        conditions = [*conditions, "_zone = zone"]
    lookup_time_expr = f"""CASE WHEN _wall < {_RECURRING_RULES_EPOCH} THEN greatest(_wall, {_MIN_EPOCH})
        ELSE {_RECURRING_RULES_EPOCH} + (_wall - {_RECURRING_RULES_EPOCH}) % {_GREGORIAN_CYCLE_SEC} END"""
    is_steady = "_time >= _steady_from"
    is_skipped = "_time < _steady_from AND _after > _before"
    epoch_expr = f"""CASE WHEN {is_steady} THEN _wall - _after
        WHEN _after > _before THEN _instant + _wall - _time END"""
    reading_expr = f"""struct(
        {epoch_expr} AS epoch, {is_skipped} AS skipped,
        coalesce({epoch_expr}, _wall - _before) AS first_epoch,
        _time - _steady_from AS steady_since, _end - _time AS steady_for
    ) AS reading"""
    return (
        df.withColumn("_wall", wall_second)
        .selectExpr("*", f"{lookup_time_expr} AS _time")
        .selectExpr("*", f"shiftright(_time, {_SPAN_BITS}) AS _own_span")
        .join(
            broadcast(spark.createDataFrame(lookup)),
            expr(" AND ".join(conditions)),
            "left",
        )
        .select(*df.columns, expr(reading_expr))
    )


def with_scheduled_epoch(df: DataFrame, seconds_col: str, zone: str) -> DataFrame:
    """Add ``scheduled_epoch``, computed from seconds since the start of the service date.

    Nonexistent times shift forward to the end of the gap. Ambiguous times resolve to null.
    """
    resolved = resolve_wall_time(
        df, scheduled_wall_second(col("service_date"), col(seconds_col)), zone
    )
    return resolved.select(*df.columns, col("reading.epoch").alias("scheduled_epoch"))
