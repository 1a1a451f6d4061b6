"""Analysis of each line's daily delay series in the context of its disruption periods.

Inputs have one row per line, direction and day, regardless of how many trains ran.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    dense_rank,
    explode,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from railgauge.functions.alert_rules import effect_in
from railgauge.functions.arithmetic import ceil_div, floor_div, to_tenths
from railgauge.functions.dates import weekday
from railgauge.operators.history import (
    SERIES_KEY,
    weight_percentiles,
    compute_weighted_delay,
)
from railgauge.operators.percentiles import DELAY_PERCENTILES
from railgauge.operators.status import expand_ranges
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings

_LINE_DIRECTION_KEY = ["line", "direction_id"]

# The delay bounds are two percentiles, padded by a percentage of the spread between them.
_LOW_PERCENTILE = 2
_HIGH_PERCENTILE = 98
_PAD_PERCENT = 12
_FLAT_PAD_SEC = 60
_MIN_VALUES = 5


def with_disruptions(series: DataFrame, line_ranges: DataFrame) -> DataFrame:
    """Add the effect and reason of the disruption period that each day falls in, if any."""
    return series.join(
        expand_ranges(line_ranges, "service_date"), ["line", "service_date"], "left"
    )


def mask_disrupted(annotated: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Null out delays in the output of ``with_disruptions`` on days with an altered service pattern.

    On those days, delays are measured against a schedule that trains were not meant to follow.
    """
    is_masked = effect_in(settings.masking_effects)
    return annotated.select(
        *SERIES_KEY,
        "effect",
        is_masked.alias("masked"),
        *[when(~is_masked, col(name)).alias(name) for name in DELAY_PERCENTILES],
    )


def compute_robust_delay_bounds(masked_series: DataFrame) -> DataFrame:
    """Compute lower and upper bounds on daily delay per line and direction, ignoring outliers."""
    values = masked_series.select(
        *_LINE_DIRECTION_KEY,
        explode(array(*[to_tenths(col(name)) for name in DELAY_PERCENTILES])).alias(
            "value"
        ),
    )
    group_window = Window.partitionBy(_LINE_DIRECTION_KEY)
    ranked = values.withColumns(
        {
            "position": row_number().over(group_window.orderBy(asc_nulls_last("value")))
            - 1,
            "n_values": count("value").over(group_window),
        }
    )

    def value_at_percentile(percentile: int) -> Column:
        position = floor_div((col("n_values") - 1) * percentile, 100)
        return F.max(when(col("position") == position, col("value")))

    percentiles = ranked.groupBy(*_LINE_DIRECTION_KEY, "n_values").agg(
        value_at_percentile(_LOW_PERCENTILE).alias("low"),
        value_at_percentile(_HIGH_PERCENTILE).alias("high"),
    )
    # 1% of a tenth of a second is 1 ms, so the padding is an exact integer in milliseconds.
    spread = col("high") - col("low")
    pad_ms = when(spread == 0, _FLAT_PAD_SEC * 1000).otherwise(spread * _PAD_PERCENT)
    lower = floor_div(col("low") * 100 - pad_ms, 1000)
    upper = ceil_div(col("high") * 100 + pad_ms, 1000)
    bounds = {
        "lower_sec": lower,
        "upper_sec": upper,
        "lower_with_zero": least(lower, lit(0)),
        "upper_with_zero": greatest(upper, lit(0)),
    }
    has_enough_values = col("n_values") >= _MIN_VALUES
    return percentiles.select(
        *_LINE_DIRECTION_KEY,
        "n_values",
        *[when(has_enough_values, bound).alias(name) for name, bound in bounds.items()],
    )


def find_delay_spike_days(
    annotated: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the days in the output of ``with_disruptions`` whose p90 delay exceeds the upper bound.

    ``lines_spiking`` distinguishes network-wide incidents from those affecting a single line.
    """
    annotated = checkpoint(annotated)
    bounds = compute_robust_delay_bounds(mask_disrupted(annotated, settings))
    date_window = Window.partitionBy("service_date")
    return (
        annotated.join(bounds, _LINE_DIRECTION_KEY)
        .filter(col("delay_p90_sec") > col("upper_sec"))
        .withColumn("nth_line", dense_rank().over(date_window.orderBy("line")))
        .select(
            *SERIES_KEY,
            *DELAY_PERCENTILES,
            "upper_sec",
            "effect",
            "reason",
            F.max("nth_line").over(date_window).cast("long").alias("lines_spiking"),
        )
    )


def build_weekday_hour_profile(
    hourly: DataFrame, masked_series: DataFrame
) -> DataFrame:
    """Aggregate delay by weekday and hour, excluding masked days.

    Hours after midnight belong to the previous service day, matching how riders experience them.
    """
    unmasked = hourly.join(
        masked_series.filter(~col("masked")), SERIES_KEY, "left_semi"
    )
    group_key = [*_LINE_DIRECTION_KEY, "weekday", "hour"]
    return compute_weighted_delay(
        weight_percentiles(unmasked).withColumn("weekday", weekday("service_date")),
        group_key,
        count_distinct("service_date").alias("days"),
    ).select(*group_key, "days", "n", *DELAY_PERCENTILES)
