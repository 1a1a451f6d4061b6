"""Shared constants and helpers for model training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from railgauge.scratch import checkpoint

SEED = 20230101
# First date of the holdout set for models trained on alerts.
HOLDOUT_FROM = date(2026, 6, 1)

_ROWS_PER_PARTITION = 50_000


def repartition_deterministically(df: DataFrame, *keys: str) -> tuple[DataFrame, int]:
    """Repartition and sort by a unique key, and return the result with its row count.

    MLlib draws random numbers per partition, so a seed only makes a fit reproducible if the
    partitioning and row order do not depend on the input files or on the cluster size.
    """
    df = checkpoint(df)
    n_rows = df.count()
    repartitioned = df.repartition(
        2 + n_rows // _ROWS_PER_PARTITION, *keys
    ).sortWithinPartitions(*keys)
    return checkpoint(repartitioned), n_rows
