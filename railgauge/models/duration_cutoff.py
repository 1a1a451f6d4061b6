"""Estimate the duration cutoff that separates short incidents from long disruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, floor, ln, sqrt, struct

from railgauge.functions.clock import micros_to_hours, micros_between
from railgauge.operators.alerts import filter_valid_periods
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.scans import max_before, with_running_aggregates, sum_before
from railgauge.scratch import checkpoint

# Sum log durations as decimals so that totals do not depend on summation order.
_DECIMAL_TYPE = "decimal(18,15)"
_BUCKETS_PER_LOG_UNIT = 64


def duration_cutoffs(alerts: DataFrame) -> DataFrame:
    """For each effect, find the short/long split of log durations that minimizes squared error.

    Every split between two adjacent distinct durations is scored from running totals, so the
    result is the global optimum. The cutoff is the geometric mean of those two durations.
    """
    hours = micros_to_hours(micros_between(col("start"), col("end"))).alias("hours")
    durations = checkpoint(
        filter_valid_periods(alerts)
        .filter(col("effect").isNotNull())
        .select("effect", hours)
        .groupBy("effect", "hours")
        .agg(
            count("*").alias("alerts"),
            F.sum(ln("hours").cast(_DECIMAL_TYPE)).alias("logs"),
        )
    )
    totals = durations.groupBy("effect").agg(
        F.sum("alerts").alias("n"), F.sum("logs").alias("all_logs")
    )
    candidate_splits = with_running_aggregates(
        durations,
        ["effect"],
        "hours",
        floor(ln("hours") * _BUCKETS_PER_LOG_UNIT),
        n_short=sum_before(col("alerts")),
        short_logs=sum_before(col("logs")),
        longest_short=max_before(col("hours")),
    ).filter(col("n_short") > 0)

    n_short = col("n_short")
    n_long = col("n") - col("n_short")
    short_log_sum = col("short_logs").cast("double")
    short_mean = short_log_sum / n_short
    long_mean = (col("all_logs") - short_log_sum) / n_long
    # Maximizing between-class variance is equivalent to minimizing within-class squared error.
    split_stats = struct(
        (F.pow(long_mean - short_mean, 2) * n_short * n_long).alias("separation"),
        sqrt(col("longest_short") * col("hours")).alias("cutoff_hours"),
        n_short,
        exp(short_mean).alias("short_hours"),
        exp(long_mean).alias("long_hours"),
    )
    return (
        candidate_splits.join(broadcast_if_small(totals), "effect")
        .groupBy("effect", "n")
        .agg(F.max(split_stats).alias("best"))
        .select("effect", "n", "best.*")
        .drop("separation")
    )
