"""Predict a run's end delay from its start delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from railgauge.functions.lines import is_reported_line
from railgauge.operators.history import get_date_range
from railgauge.operators.joins import broadcast_if_small
from railgauge.scratch import stage
from railgauge.settings import DEFAULTS, Settings


def end_delay_model(
    runs: DataFrame, test_days: int = 30, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear regression per line and direction, and evaluate it on the most recent runs.

    The baseline predicts that a run's end delay equals its start delay.
    """
    keys = ["line", "direction_id"]
    start_delay = col("start_delay_sec")
    end_delay = col("end_delay_sec")
    runs = stage(
        runs.filter(is_reported_line(settings)).select(
            *keys, "service_date", start_delay, end_delay
        ),
        "runs",
    )
    is_holdout = col("service_date") >= date_sub(
        lit(get_date_range(runs).last), test_days
    )

    coefficients = broadcast_if_small(
        runs.filter(~is_holdout)
        .groupBy(keys)
        .agg(
            count("*").alias("n_train"),
            regr_intercept(end_delay, start_delay).alias("intercept_sec"),
            regr_slope(end_delay, start_delay).alias("slope"),
            (F.min(start_delay) < F.max(start_delay)).alias("varies"),
        )
        .filter("varies")
    )

    def holdout_mae(predicted: Column) -> Column:
        return avg(when(is_holdout, F.abs(predicted - end_delay)))

    coefficient_cols = ["intercept_sec", "slope"]
    return (
        runs.join(coefficients, keys)
        .groupBy(*keys, "n_train", *coefficient_cols)
        .agg(
            count_if(is_holdout).alias("n_test"),
            holdout_mae(col("intercept_sec") + col("slope") * start_delay).alias(
                "test_mae_sec"
            ),
            holdout_mae(start_delay).alias("baseline_mae_sec"),
        )
        .select(
            *keys,
            "n_train",
            "n_test",
            *coefficient_cols,
            "test_mae_sec",
            "baseline_mae_sec",
        )
    )
