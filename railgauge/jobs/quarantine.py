"""Quarantine rejected stop events so that feed owners can investigate them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railgauge.operators.event_audits import count_event_outcomes, get_rejected_events
from railgauge.settings import DEFAULTS, Settings
from railgauge.sources import schemas


def quarantine_events(
    events: DataFrame, roster: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write rejected events and their reasons to a new table, and count all events by outcome."""
    get_rejected_events(events, roster, settings).write.partitionBy("outcome").parquet(
        path
    )
    quarantined_df = events.sparkSession.read.schema(schemas.QUARANTINE_SCHEMA).parquet(
        path
    )
    return count_event_outcomes(events, quarantined_df)
