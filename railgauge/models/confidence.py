"""Estimate confidence intervals for each line's mean delay by bootstrapping over days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from railgauge.functions.arithmetic import to_tenths
from railgauge.models.training import SEED

_MIN_DAYS = 4


def _weighted_mean(days: Column) -> Column:
    def sum_field(field: str) -> Column:
        return aggregate(days[field], lit(0).cast("long"), lambda acc, x: acc + x)

    return sum_field("weight") / (sum_field("n") * 10)


def confidence_bands(trend: DataFrame, n_resamples: int = 4000) -> DataFrame:
    """Compute each line's weighted mean delay, bootstrap standard error and 95% interval.

    Days are resampled rather than arrivals, since delays within a day are correlated. Sample
    indices are hashes of line, resample and position, so task retries are deterministic.
    """
    weighted_delay = to_tenths(col("delay_p50_sec")) * col("n")
    day = struct("service_date", weighted_delay.alias("weight"), "n")
    lines = trend.groupBy("line").agg(
        count("*").alias("days"), sort_array(collect_list(day)).alias("observed")
    )

    def sample_day(_day: Column, position: Column) -> Column:
        index = pmod(xxhash64(lit(SEED), "line", "resample", position), "days")
        return get("observed", index.cast("int"))

    bootstrap_means = (
        lines.withColumn("mean_p50_sec", _weighted_mean(col("observed")))
        .withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
        .withColumn("drawn", transform("observed", sample_day))
        .groupBy("line", "days", "mean_p50_sec")
        .agg(sort_array(collect_list(_weighted_mean(col("drawn")))).alias("means"))
    )

    def average(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x) / n_resamples

    deviations = transform("means", lambda mean: mean - col("mean_p50_sec"))
    variance = average(transform(deviations, lambda x: x * x)) - F.pow(
        average(deviations), 2
    )
    estimates = {
        "std_error_sec": sqrt(variance),
        "low_sec": col("means")[n_resamples // 40],
        "high_sec": col("means")[n_resamples - 1 - n_resamples // 40],
    }
    has_enough_days = col("days") >= _MIN_DAYS
    return bootstrap_means.select(
        "line",
        "days",
        "mean_p50_sec",
        *[
            when(has_enough_days, value).alias(name)
            for name, value in estimates.items()
        ],
    )
