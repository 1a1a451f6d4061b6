"""Queries that correlate alerts with delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import alert_impact, punctuality
from railgauge.plans.inputs import load_alerts, load_delays
from railgauge.plans.status import daily_status


def delay_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each line's delays for normal days and for each disruption effect."""
    return punctuality.compute_delay_by_status(
        load_delays(spark, folder), daily_status(spark, folder)
    )


def alert_delay_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the delay during each alert with a baseline from the preceding week."""
    return alert_impact.alert_delay_impact(
        load_delays(spark, folder), load_alerts(spark, folder)
    )


def unexplained_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize severely delayed arrivals with no active alert, per line and day."""
    return alert_impact.unexplained_lateness(
        load_delays(spark, folder), load_alerts(spark, folder)
    )
