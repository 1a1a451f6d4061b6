"""DataFrame and Column utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from weakref import WeakSet

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform

from railgauge.scratch import stage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_PER_FILE_SETTING = "spark.sql.files.maxRecordsPerFile"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Several copies of each text batch are held in on-heap and off-heap memory. At Spark's default of
# 64 MB, this exhausts a small executor's memory during a long job.
SMALL_BATCHES = {BATCH_BYTES_SETTING: 4 << 20}

_materialized: WeakSet[DataFrame] = WeakSet()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def materialize(
    df: DataFrame, label: str, conf_overrides: Mapping[str, int] | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and have Spark delete its shuffle files immediately.

    A multi-step job then needs only enough disk for its largest step, rather than for all steps.
    ``conf_overrides`` apply to this write only. An already materialized DataFrame is returned as is.
    """
    if df in _materialized:
        return df
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for key, value in {
            _SHUFFLE_CLEANUP_SETTING: "true",
            **(conf_overrides or {}),
        }.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, str(value))
        staged_df = stage(df, label)
    _materialized.add(staged_df)
    return staged_df
