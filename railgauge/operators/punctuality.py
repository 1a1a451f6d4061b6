"""Long-term delay aggregates by month, stop and daily service status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    grouping,
    lit,
    nullif,
    when,
)

from railgauge.functions.arithmetic import percent, to_tenths
from railgauge.functions.dates import month_start
from railgauge.functions.lines import is_reported_line
from railgauge.operators.delays import DELAY_COLUMN, HOURLY_KEY, hourly_delay_summary
from railgauge.operators.history import weight_percentiles, compute_weighted_delay
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.percentiles import (
    DELAY_PERCENTILES,
    build_histogram,
    percentile_aggregates,
)
from railgauge.operators.scans import with_running_aggregates, sum_before
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings

_ROLLUP_LEVELS = (
    ["month", "line", "direction_id"],
    ["month", "line"],
    ["month"],
    ["line"],
    [],
)


def is_late(settings: Settings) -> Column:
    """Return a predicate for arrivals that exceed the late threshold and are rated bad."""
    return col(DELAY_COLUMN) > settings.late_sec


def build_punctuality_rollup(
    delays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count good, warn and bad arrivals by month, line and direction, with subtotals and a total.

    Subtotals are rolled up from the finest grain to avoid duplicating arrivals per grouping set.
    """
    base_keys = _ROLLUP_LEVELS[0]
    is_on_time = col(DELAY_COLUMN) <= settings.on_time_sec
    counts = {
        "n": F.count("*"),
        "n_good": count_if(is_on_time),
        "n_warn": count_if(~is_on_time & ~is_late(settings)),
        "n_bad": count_if(is_late(settings)),
    }
    level_parts = [
        when(grouping(name) == 0, name.removesuffix("_id")) for name in base_keys
    ]
    level = coalesce(nullif(concat_ws("_", *level_parts), lit("")), lit("all"))
    return (
        delays.filter(is_reported_line(settings))
        .withColumn("month", month_start("service_date"))
        .groupBy(base_keys)
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.sum(DELAY_COLUMN).alias("total"),
        )
        .groupingSets(_ROLLUP_LEVELS, *base_keys)
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in counts],
            (F.sum("total") / F.sum("n")).alias("mean_delay_sec"),
        )
        .select("level", *base_keys, *counts, "mean_delay_sec")
    )


def _aggregate_pooled_delays(
    delays: DataFrame, keys: Sequence[str], distinct_col: str, settings: Settings
) -> DataFrame:
    """Compute ``n``, percentiles, ``late_pct`` and ``distinct_col``'s distinct count per group."""
    late_count = F.sum(when(is_late(settings), col("n")).otherwise(0))
    return (
        build_histogram(delays, [*keys, distinct_col], DELAY_COLUMN)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            *percentile_aggregates(DELAY_COLUMN, DELAY_PERCENTILES, counted=True),
            percent(late_count, F.sum("n")).alias("late_pct"),
            count_distinct(distinct_col).alias("distinct"),
        )
    )


def rank_stops_by_delay(delays: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank stops by descending exact p90 delay across all lines that serve them."""
    stop_delays = delays.filter(col("stop_id").isNotNull())
    stop_stats = checkpoint(
        _aggregate_pooled_delays(stop_delays, ["stop_id"], "route_id", settings)
    )
    p90_desc = -to_tenths(col("delay_p90_sec"))
    return with_running_aggregates(
        stop_stats, [], "stop_id", p90_desc, ahead=sum_before(lit(1))
    ).select(
        "stop_id",
        "n",
        col("distinct").alias("routes"),
        *DELAY_PERCENTILES,
        "late_pct",
        (col("ahead") + 1).cast("int").alias("rank"),
    )


def compute_delay_by_status(
    delays: DataFrame, daily_status: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute delay statistics per line for normal days and for each disruption type."""
    status = daily_status.select(
        "route_id",
        col("date").alias("service_date"),
        coalesce("effect", lit("NORMAL")).alias("status"),
    )
    labelled = delays.filter(is_reported_line(settings)).join(
        broadcast_if_small(status), ["route_id", "service_date"]
    )
    return _aggregate_pooled_delays(
        labelled, ["line", "status"], "service_date", settings
    ).select(
        "line",
        "status",
        col("distinct").alias("days"),
        "n",
        *DELAY_PERCENTILES,
        "late_pct",
    )


def audit_blend_error(delays: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the published weighted average of hourly percentiles with the exact pooled values."""
    keys = ["line", "month"]
    month = month_start("service_date")
    # Both sides of the join reuse this shuffle, so arrivals are scanned only once.
    histogram = build_histogram(
        delays.filter(is_reported_line(settings)), HOURLY_KEY, DELAY_COLUMN
    )
    pooled = (
        histogram.groupBy("line", month.alias("month"), DELAY_COLUMN)
        .agg(F.sum("n").alias("n"))
        .groupBy(keys)
        .agg(
            F.sum("n").alias("n"),
            *percentile_aggregates(
                DELAY_COLUMN, {"pooled_p50_sec": 50, "pooled_p90_sec": 90}, counted=True
            ),
        )
    )
    hourly = weight_percentiles(
        hourly_delay_summary(histogram, counted=True)
    ).withColumn("month", month)
    blended = compute_weighted_delay(hourly, keys).select(
        *keys,
        col("delay_p50_sec").alias("blended_p50_sec"),
        col("delay_p90_sec").alias("blended_p90_sec"),
    )

    def compute_error(percentile: str) -> Column:
        estimate = col(f"blended_{percentile}_sec")
        exact = col(f"pooled_{percentile}_sec")
        return ((to_tenths(estimate) - to_tenths(exact)) / 10).alias(
            f"{percentile}_error_sec"
        )

    return pooled.join(blended, keys).select(
        "*", compute_error("p50"), compute_error("p90")
    )
