"""Exact percentiles of durations in integer seconds.

Spark's ``percentile`` buffers a count per distinct value rather than every row in a group, and
partially aggregates those counts before the shuffle. Delays are integers between -3600 and 3600
seconds, so a group of any size needs at most 7201 counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile, rint

DELAY_PERCENTILES = {"delay_p50_sec": 50, "delay_p90_sec": 90}


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count rows as ``n`` per group and value.

    Histograms can be stored and merged, and make percentiles faster to compute for large groups.
    """
    return df.groupBy(*keys, value_col).agg(count("*").alias("n"))


def percentile_aggregates(
    value_col: Column | str, percentiles: Mapping[str, int], counted: bool = False
) -> list[Column]:
    """Build named percentile aggregates over raw rows, or over a histogram if ``counted`` is set.

    Percentile p is linearly interpolated at zero-based position ``p / 100 * (n - 1)`` of the sorted
    values. The exact result is a multiple of 0.01, so rounding removes only floating-point error.
    """
    fractions = [percent / 100 for percent in percentiles.values()]
    quantiles = percentile(value_col, fractions, col("n") if counted else 1)
    return [
        (rint(quantiles[i] * 100) / 100 + 0.0).alias(name)
        for i, name in enumerate(percentiles)
    ]
