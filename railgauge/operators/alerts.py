"""Deduplicate alert feed snapshots into one row per alert occurrence.

An occurrence is one period of one alert on one route and direction. Its key includes the start
time, because an alert for recurring work keeps its id from one period to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping,
    row_number,
    struct,
    when,
)

from railgauge.functions.alert_rules import eligibility_checks, is_eligible
from railgauge.functions.clock import midnight
from railgauge.operators.joins import join_null_safe
from railgauge.settings import DEFAULTS, Settings

OCCURRENCE_KEY = ["id", "route_id", "direction_id", "start"]
CONTENT_COLUMNS = ["effect", "cause", "header", "end", "n_stops"]
_COLUMN_ORDER = [
    *OCCURRENCE_KEY[:3],
    "effect",
    "cause",
    "header",
    "start",
    "end",
    "n_stops",
]


def tracked_snapshots(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep snapshots of alerts on the configured routes that start from the configured date on."""
    return snapshots.filter(
        col("route_id").isin(*settings.alert_routes)
        & (col("start") >= midnight(settings.alerts_since))
    )


def alert_text_struct() -> Column:
    """Build a sortable struct of a snapshot's text fields whose maximum is the latest revision.

    A null timestamp sorts as the latest, and the text fields break ties.
    """
    return struct(
        col("stamp").isNull().alias("unstamped"), "stamp", "header", "effect", "cause"
    )


def unpack_alert_text(df: DataFrame) -> DataFrame:
    """Replace the ``wording`` struct with its three text fields."""
    text_cols = {name: col("wording")[name] for name in ("effect", "cause", "header")}
    return df.withColumns(text_cols).drop("wording")


def aggregate_stop_mentions(
    snapshots: DataFrame, keys: Sequence[str] = OCCURRENCE_KEY
) -> DataFrame:
    """Pre-aggregate snapshots to one row per occurrence and stop.

    The result retains everything ``aggregate_occurrences`` needs. Mentions from separate batches
    can be aggregated together, even if they contain duplicates.
    """
    return snapshots.groupBy(*keys, "stop_id").agg(
        F.max(alert_text_struct()).alias("wording"), F.max("end").alias("end")
    )


def compact_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate each occurrence's snapshots to one row per revision and one row per stop.

    A stop row has null text and end, and the timestamp of the stop's first mention. Both row types
    come from one scan and a hash aggregate, which avoids sorting raw snapshots with their text and
    shuffling the text again for every stop.
    """
    revision_cols = ["stamp", "header", "effect", "cause"]
    is_revision = grouping("stop_id") == 1
    return (
        snapshots.withColumn("named_at", col("stamp"))
        .groupingSets(
            [[*OCCURRENCE_KEY, *revision_cols], [*OCCURRENCE_KEY, "stop_id"]],
            *OCCURRENCE_KEY,
            *revision_cols,
            "stop_id",
        )
        .agg(
            when(is_revision, F.max("end")).alias("end"),
            F.min("named_at").alias("named_at"),
        )
        .drop("stamp")
        .withColumnRenamed("named_at", "stamp")
    )


def aggregate_occurrences(
    mentions: DataFrame, keys: Sequence[str] = OCCURRENCE_KEY, stops_repeat: bool = True
) -> DataFrame:
    """Return one row per occurrence with its latest text, maximum end and distinct stop count."""
    aggregated = mentions.groupBy(*keys).agg(
        F.max("wording").alias("wording"),
        F.max("end").alias("end"),
        (count_distinct if stops_repeat else count)("stop_id").alias("n_stops"),
    )
    extra_keys = [key for key in keys if key not in OCCURRENCE_KEY]
    return unpack_alert_text(aggregated).select(*_COLUMN_ORDER, *extra_keys)


def alert_occurrences(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the alert table, keeping all effects so that policy changes need no re-ingestion."""
    compacted = compact_snapshots(tracked_snapshots(snapshots, settings))
    return aggregate_occurrences(
        compacted.withColumn("wording", alert_text_struct()), stops_repeat=False
    )


def join_affected_stops(snapshots: DataFrame, alerts: DataFrame) -> DataFrame:
    """Join each occurrence to the distinct stops listed in any of its snapshots."""
    stops = (
        snapshots.filter(col("stop_id").isNotNull())
        .select(*OCCURRENCE_KEY, "stop_id")
        .distinct()
    )
    return join_null_safe(stops, alerts, OCCURRENCE_KEY)


def filter_valid_periods(alerts: DataFrame) -> DataFrame:
    """Keep the occurrences that end after they start."""
    return alerts.filter(col("end") > col("start"))


def eligible_alerts(alerts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep the occurrences that are eligible to set a day's status."""
    return alerts.filter(is_eligible(settings))


def evaluate_alert_eligibility(
    alerts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every occurrence with the result of each eligibility check."""
    return alerts.select(
        *OCCURRENCE_KEY,
        *[check.alias(name) for name, check in eligibility_checks(settings).items()],
        is_eligible(settings).alias("eligible"),
    )


def count_by_effect(alerts: DataFrame) -> DataFrame:
    """Count occurrences per effect and rank the effects by descending frequency."""
    rank_window = Window.orderBy(desc("occurrences"), "effect")
    return (
        alerts.filter(col("effect").isNotNull())
        .groupBy("effect")
        .agg(count("*").alias("occurrences"))
        .withColumn("position", row_number().over(rank_window))
    )


def classify_alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mark each row of ``after`` as inserted, updated or unchanged relative to ``before``."""
    content = struct(*CONTENT_COLUMNS)
    previous = before.select(*OCCURRENCE_KEY, content.alias("earlier"))
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == content, "unchanged")
        .otherwise("updated")
    )
    return join_null_safe(after, previous, OCCURRENCE_KEY, "left").select(
        *after.columns, change_type.alias("change")
    )
