"""Forecast each line's median delay for the next day.

The forecast is the line's rolling median over the last quarter, adjusted by the deviations of its
last day, its last week and the same weekday from that median. The three features are weighted by
a ridge regression over all lines, refitted for every date on an expanding window of earlier dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from railgauge.functions.arithmetic import to_tenths
from railgauge.functions.dates import weekday
from railgauge.operators.history import DelayHistory, compute_daily_delay
from railgauge.scratch import checkpoint

_LOOKBACK_DAYS = 91
_SIGNALS = ("last_day", "last_week", "same_weekday")
# Clip deviations to two minutes (in tenths of a second) so that outliers do not dominate the fit.
_MAX_DEVIATION = 1200
_RIDGE_PENALTY = _MAX_DEVIATION**2


def _median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values), 1))


def _signals(daily_delays: DataFrame) -> DataFrame:
    """Compute each day's baseline, rolling median and features from its line's earlier days."""
    line_window = Window.partitionBy("line").orderBy("service_date")
    day = struct("value", weekday("service_date").alias("weekday"))
    lookback_values = col("remembered.value")
    same_weekday = F.filter(
        "remembered", lambda past_day: past_day["weekday"] == weekday("service_date")
    )

    def clipped_deviation(value: Column) -> Column:
        deviation = zeroifnull(value - col("usual"))
        return greatest(least(deviation, lit(_MAX_DEVIATION)), lit(-_MAX_DEVIATION))

    return (
        daily_delays.withColumn("value", to_tenths(col("delay_p50_sec")))
        .withColumns(
            {
                "remembered": collect_list(day).over(
                    line_window.rowsBetween(-_LOOKBACK_DAYS, -1)
                ),
                "baseline": avg("value").over(
                    line_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .withColumn("usual", _median(lookback_values))
        .withColumns(
            {
                "last_day": clipped_deviation(try_element_at(lookback_values, lit(-1))),
                "last_week": clipped_deviation(
                    _median(F.slice(reverse(lookback_values), 1, 7))
                ),
                "same_weekday": clipped_deviation(_median(same_weekday["value"])),
                "target": clipped_deviation(col("value")),
            }
        )
        .drop("remembered")
    )


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _fit_ridge_weights(features: DataFrame) -> DataFrame:
    """Fit ridge regression weights for each date on all earlier dates.

    The normal equations are built from running integer sums and solved by Cramer's rule.
    """
    products = {
        f"{a}_{b}": col(a) * col(b) for a in (*_SIGNALS, "target") for b in _SIGNALS
    }
    expanding_window = Window.orderBy("service_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_sums = (
        features.groupBy("service_date")
        .agg(*[F.sum(product).alias(name) for name, product in products.items()])
        .withColumns(
            {
                name: F.sum(name).over(expanding_window).cast("double")
                for name in products
            }
        )
    )

    def matrix_row(a: str) -> list[Column]:
        return [col(f"{a}_{b}") + (_RIDGE_PENALTY if a == b else 0) for b in _SIGNALS]

    def determinant(replaced_feature: str | None = None) -> Column:
        return _determinant(
            [matrix_row("target" if a == replaced_feature else a) for a in _SIGNALS]
        )

    weights = [
        (determinant(name) / col("scale")).alias(f"{name}_weight") for name in _SIGNALS
    ]
    return running_sums.withColumn("scale", determinant()).select(
        "service_date", *weights
    )


def next_day_forecast(history: DelayHistory) -> DataFrame:
    """Return the actual and predicted delay for each line and day of the overview window.

    The baseline is the unweighted mean of the line's earlier days.
    """
    features = checkpoint(_signals(compute_daily_delay(history, history.span)))
    correction = sum(col(name) * col(f"{name}_weight") for name in _SIGNALS)
    return (
        features.filter(col("service_date").between(*history.overview_window))
        .join(_fit_ridge_weights(features), "service_date")
        .select(
            "line",
            "service_date",
            col("delay_p50_sec").alias("actual_sec"),
            (zeroifnull("baseline") / 10).alias("baseline_sec"),
            (zeroifnull(col("usual") + correction) / 10).alias("predicted_sec"),
        )
    )
