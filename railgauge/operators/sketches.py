"""Approximate aggregates using mergeable sketches, whose size does not depend on the row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from railgauge.functions.dates import month_start
from railgauge.functions.lines import is_reported_line
from railgauge.operators.delays import DELAY_COLUMN
from railgauge.operators.history import get_date_range
from railgauge.operators.percentiles import DELAY_PERCENTILES
from railgauge.settings import DEFAULTS, Settings

# A KLL quantile sketch of this size has a rank error of about 0.2 percentage points.
_QUANTILE_SKETCH_K = 1600
# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def _delay_sketch() -> Column:
    return kll_sketch_agg_bigint(DELAY_COLUMN, _QUANTILE_SKETCH_K).alias("sketch")


def _estimate_percentiles(percentiles: Mapping[str, int]) -> list[Column]:
    return [
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        .cast("double")
        .alias(name)
        for name, percentile in percentiles.items()
    ]


def build_daily_delay_sketches(
    delays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a KLL sketch of delays and a row count for each reported line and service date."""
    return (
        delays.filter(is_reported_line(settings))
        .groupBy("line", "service_date")
        .agg(count("*").alias("n"), _delay_sketch())
    )


def estimate_window_percentiles(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Estimate delay percentiles per line over trailing windows by merging the daily sketches."""
    as_of = get_date_range(sketches).last
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_K).alias("sketch")
    return (
        sketches.filter(col("service_date") >= date_sub(lit(as_of), max(window_days)))
        .withColumn("window_days", explode(lit(list(window_days))))
        .filter(datediff(lit(as_of), "service_date") <= col("window_days"))
        .groupBy("line", "window_days")
        .agg(F.sum("n").alias("n"), merged_sketch)
        .select("line", "window_days", "n", *_estimate_percentiles(DELAY_PERCENTILES))
    )


def estimate_stop_hour_percentiles(delays: DataFrame) -> DataFrame:
    """Estimate median and tail delay for each stop and hour of the day."""
    return (
        delays.filter(col("stop_id").isNotNull())
        .groupBy("stop_id", "hour")
        .agg(count("*").alias("n"), _delay_sketch())
        .select(
            "stop_id",
            "hour",
            "n",
            *_estimate_percentiles({**DELAY_PERCENTILES, "delay_p98_sec": 98}),
        )
    )


def estimate_distinct_runs(events: DataFrame) -> DataFrame:
    """Estimate distinct run counts in the raw feed by stop and month, with subtotals and a grand total.

    Totals are computed by merging the finest-grained sketches, so each event is counted only once.
    """
    run_hash = xxhash64("service_date", "trip_id")
    return (
        events.dropna(subset=["trip_id", "stop_id", "stop_timestamp"])
        .groupBy("stop_id", month_start("service_date").alias("month"))
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg(run_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .cube("stop_id", "month")
        .agg(
            F.sum("reports").alias("reports"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("runs"),
        )
    )
