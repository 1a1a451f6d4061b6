"""Inspect a store's version history: the contents of each version and any restated metrics."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from railgauge.operators.history import (
    DelayHistory,
    direction_delay_series,
    diff_delay_series,
)
from railgauge.operators.reconcile import with_stored_counts
from railgauge.settings import DEFAULTS, Settings
from railgauge.sources.store import Store


def version_contents(store: Store, versions: Iterable[int]) -> DataFrame:
    """Return the manifest entries and their stored row counts for one or more versions."""

    def read_contents(snapshot: Store) -> DataFrame:
        manifest_df = snapshot.read_manifest().select(
            lit(snapshot.version).alias("version"), "*"
        )
        counts_df = with_stored_counts(
            manifest_df, snapshot.delay_summary.read(), snapshot.footprint.read()
        )
        return counts_df.select("version", *counts_df.drop("version").columns)

    return reduce(
        DataFrame.union, (read_contents(store.at(version)) for version in versions)
    )


def diff_daily_delays(
    old_store: Store, new_store: Store, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return published daily delays that differ between two versions, each using its own window."""
    histories = (
        DelayHistory.of(store.delay_summary.read(), settings)
        for store in (old_store, new_store)
    )
    return diff_delay_series(*map(direction_delay_series, histories))
