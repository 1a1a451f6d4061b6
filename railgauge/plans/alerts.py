"""Queries on alert occurrences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from railgauge.functions.clock import midnight
from railgauge.operators import alert_patterns, alerts
from railgauge.plans.inputs import load_alerts
from railgauge.scratch import checkpoint, new_scratch_path
from railgauge.settings import STATUS_PERIOD
from railgauge.sources.feeds import Feeds
from railgauge.streaming.alerts import AlertTable


def _load_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.tracked_snapshots(Feeds(spark, folder).alert_snapshots)


def alert_effect_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count alert occurrences per effect, most frequent first."""
    return alerts.count_by_effect(load_alerts(spark, folder))


def alert_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Flag occurrences eligible to set daily status and report the rule rejecting each other one."""
    return alerts.evaluate_alert_eligibility(load_alerts(spark, folder))


def alert_table_upsert(
    spark: SparkSession, folder: str, second_delivery_from: date = date(2026, 6, 1)
) -> DataFrame:
    """Upsert snapshots in two batches and return the alert table with each row's change type."""
    snapshots = Feeds(spark, folder).alert_snapshots
    in_first_batch = col("stamp") < midnight(second_delivery_from)
    table = AlertTable(spark, new_scratch_path(spark, "alerts"))
    table.merge(snapshots.filter(in_first_batch), batch_id=0)
    previous_alerts = checkpoint(table.read())
    table.merge(snapshots.filter(~in_first_batch | isnull("stamp")), batch_id=1)
    return alerts.classify_alert_changes(previous_alerts, table.read())


def alert_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of alert durations per effect."""
    return alert_patterns.duration_profile(load_alerts(spark, folder))


def recurring_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the active time and overall span of alerts reused for recurring work."""
    return alert_patterns.summarize_recurring_alerts(load_alerts(spark, folder))


def alert_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of changes to each occurrence's text, duration and scope."""
    return alert_patterns.build_revision_history(_load_snapshots(spark, folder))


def stop_alert_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count alert days per stop and alert type, including alerts that line status ignores."""
    snapshots = checkpoint(alerts.compact_snapshots(_load_snapshots(spark, folder)))
    occurrences = alerts.alert_occurrences(snapshots)
    return alert_patterns.count_stop_alert_days(snapshots, occurrences, STATUS_PERIOD)


def disruption_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster eligible alerts by underlying disruption, across alert IDs and routes."""
    eligible_alerts = alerts.eligible_alerts(load_alerts(spark, folder))
    return alert_patterns.cluster_disruptions(
        _load_snapshots(spark, folder), eligible_alerts
    )
