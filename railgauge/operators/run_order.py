"""Deduplicate each run's reports and order them by stop sequence, with one shuffle and one sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lead, xxhash64


def get_latest_reports(
    reports: DataFrame,
    run_key: Sequence[str],
    recency: Sequence[str],
    by: Sequence[str],
) -> tuple[DataFrame, WindowSpec]:
    """Return each call's latest report by ``recency``, and a window over each run in stop order.

    Reports are repartitioned on the ``by`` columns, which must be constant within a run. This
    co-locates runs with the same values for downstream steps. The window needs no additional
    shuffle or sort. Its first key is a hash of the run key, which sorts much faster than the date
    and string columns.
    """
    run_window = Window.partitionBy("_run", *dict.fromkeys([*run_key, *by])).orderBy(
        "stop_sequence"
    )
    next_sequence = lead("stop_sequence").over(
        run_window.orderBy("stop_sequence", *recency)
    )
    latest_reports = (
        reports.dropna(subset=["stop_sequence", "stop_id"])
        .repartition(*by)
        .withColumn("_run", xxhash64(*run_key))
        .withColumn("_latest", ~next_sequence.eqNullSafe(col("stop_sequence")))
        .filter("_latest")
        .drop("_latest")
    )
    return latest_reports, run_window
