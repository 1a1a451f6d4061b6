"""Running aggregates (prefix scans) over groups that are too large for one task.

A plain window sends a whole group to one task. Here each group is split into ordered buckets.
Running aggregates are computed within each bucket and across the per-bucket totals, and the two
results are then combined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, least, struct, zeroifnull


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(self, value: Column, window: WindowSpec, order_col: str) -> Column:
        ordered_window = window.orderBy(
            desc(order_col) if self.backwards else asc(order_col)
        )
        return self.aggregate(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over all preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda local, offset: zeroifnull(local) + zeroifnull(offset)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum over all preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return a running minimum over all following rows, which is null for the last row."""
    return RunningAggregate(value, F.min, least, backwards=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, including groups with null keys.

    Rows are ordered by ``bucket`` and then by ``order_col``, which together must be unique within
    a group. ``rows`` is read twice, so it should be an aggregate or a checkpoint.
    """
    rows = rows.withColumn("_block", struct(*keys, bucket.alias("_bucket")))
    group_window = Window.partitionBy(*[col("_block")[key] for key in keys])
    bucket_window = Window.partitionBy("_block")

    bucket_totals = rows.groupBy("_block").agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in columns.items()]
    )
    cross_bucket_cols = {
        f"_far_{name}": agg.over(col(name), group_window, "_block._bucket")
        for name, agg in columns.items()
    }
    within_bucket_cols = {
        f"_near_{name}": agg.over(agg.value, bucket_window, order_col)
        for name, agg in columns.items()
    }
    combined_cols = {
        name: agg.combine(col(f"_near_{name}"), col(f"_far_{name}"))
        for name, agg in columns.items()
    }
    return (
        rows.withColumns(within_bucket_cols)
        .join(bucket_totals.withColumns(cross_bucket_cols).drop(*columns), "_block")
        .withColumns(combined_cols)
        .drop("_block", *within_bucket_cols, *cross_bucket_cols)
    )
