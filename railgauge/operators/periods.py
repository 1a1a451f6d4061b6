"""Sweep-line operations on overlapping periods, avoiding pairwise comparisons.

A period is a half-open interval: ``[start, end)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, isnotnull, when

from railgauge.functions.arithmetic import floor_div
from railgauge.functions.clock import DAY, ceil_wall_second
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.scans import max_before, with_running_aggregates
from railgauge.scratch import checkpoint


def _with_prior_max_end(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the longest period per group and start, and add the maximum prior end as ``reach``."""
    longest = periods.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    start_date = col("start").cast("date")
    return with_running_aggregates(
        longest, keys, "start", start_date, reach=max_before(col("end"))
    )


def make_periods_disjoint(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim periods to remove overlaps within each group while preserving their coverage."""
    return (
        _with_prior_max_end(periods, keys)
        .select(*keys, greatest("start", "reach").alias("start"), "end")
        .filter(col("start") < col("end"))
    )


def group_overlapping_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each group and start to ``stretch``, the start of its chain of overlapping periods.

    Adjacent periods that only share a boundary do not overlap.
    """
    is_chain_start = col("reach").isNull() | (col("reach") <= col("start"))
    flagged = checkpoint(
        _with_prior_max_end(periods, keys).select(
            *keys, "start", when(is_chain_start, col("start")).alias("opening")
        )
    )
    start_date = col("start").cast("date")
    return with_running_aggregates(
        flagged, keys, "start", start_date, earlier=max_before(col("opening"))
    ).select(*keys, "start", coalesce("opening", "earlier").alias("stretch"))


def _build_daily_coverage(
    periods: DataFrame, days: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge periods into disjoint intervals of wall-clock seconds, bucketed by day.

    A period is carried forward only to the requested days, so one that spans decades costs no more
    than any other.
    """
    start_sec = col("since")
    prior_max_end = col("reach")
    intervals = periods.select(
        *keys,
        ceil_wall_second(col("start")).alias("since"),
        ceil_wall_second(col("end")).alias("until"),
    )
    sweep_events = checkpoint(
        days.select(*keys, (col("day") * DAY).alias("since"))
        .unionByName(intervals, allowMissingColumns=True)
        .groupBy(*keys, "since")
        .agg(F.max("until").alias("until"))
    ).withColumn("day", floor_div(start_sec, DAY))
    day_window = Window.partitionBy(*keys, "day").orderBy(start_sec)
    return (
        with_running_aggregates(
            sweep_events, keys, "since", col("day"), reach=max_before(col("until"))
        )
        .withColumn("until", greatest("until", prior_max_end))
        .filter(col("until") > start_sec)
        .withColumn("span", count_if(prior_max_end < start_sec).over(day_window))
        .groupBy(*keys, "day", "span")
        .agg(F.min(start_sec).alias("since"), F.max("until").alias("until"))
        .drop("span")
    )


def flag_covered(
    points: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``covered`` flag for points whose ``wall_second`` is within a period in their group.

    Periods are merged first, so each point is compared only with the few intervals for its day and
    matches at most one, however many periods overlapped. ``points`` is read twice.
    """
    second = col("wall_second")
    day = floor_div(second, DAY)
    coverage = _build_daily_coverage(
        periods, points.select(*keys, day.alias("day")).distinct(), keys
    )
    coverage = broadcast_if_small(
        coverage.withColumnsRenamed({key: f"_{key}" for key in keys})
    )
    conditions = [col(key) == col(f"_{key}") for key in keys]
    conditions += [day == col("day"), second >= col("since"), second < col("until")]
    return points.join(coverage, conditions, "left").select(
        *points.columns, isnotnull("since").alias("covered")
    )
