"""Analyses of alert duration, recurrence, revision history and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    struct,
    when,
)

from railgauge.functions.alert_rules import lasts_at_least
from railgauge.functions.arithmetic import percent
from railgauge.functions.clock import micros_to_hours, micros_between
from railgauge.operators.alerts import (
    OCCURRENCE_KEY,
    aggregate_occurrences,
    join_affected_stops,
    filter_valid_periods,
    alert_text_struct,
)
from railgauge.operators.components import with_components
from railgauge.operators.joins import broadcast_if_small, join_null_safe
from railgauge.operators.periods import make_periods_disjoint, group_overlapping_periods
from railgauge.operators.scans import (
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from railgauge.operators.status import with_overlap_dates
from railgauge.scratch import checkpoint
from railgauge.settings import DateRange

# Duration bands, each with its exclusive upper bound in hours.
_BANDS = {"under_2h": 2, "2h_6h": 6, "6h_12h": 12, "12h_48h": 48}
_LONGEST_BAND = "48h_plus"


def duration_profile(alerts: DataFrame) -> DataFrame:
    """Compute the distribution of each effect's occurrences across duration bands."""
    band = when(col("end").isNull(), "open").when(col("end") <= col("start"), "invalid")
    for name, hours in _BANDS.items():
        band = band.when(~lasts_at_least(hours), name)
    effect_total = F.sum("occurrences").over(Window.partitionBy("effect"))
    return (
        alerts.groupBy("effect", band.otherwise(_LONGEST_BAND).alias("band"))
        .agg(count("*").alias("occurrences"))
        .withColumn("share_pct", percent(col("occurrences"), effect_total))
    )


def summarize_recurring_alerts(alerts: DataFrame) -> DataFrame:
    """Return the actual active time and overall span of alerts reused for recurring work."""
    keys = ["id", "route_id", "direction_id"]
    duration = micros_between(col("start"), col("end"))
    periods = filter_valid_periods(alerts).select(*keys, "start", "end")
    recurring = (
        periods.groupBy(keys)
        .agg(
            count("*").alias("occurrences"),
            F.min("start").alias("first_start"),
            F.max("end").alias("last_end"),
            F.max(duration).alias("longest"),
        )
        .filter(col("occurrences") > 1)
    )
    active_time = (
        make_periods_disjoint(periods, keys)
        .groupBy(keys)
        .agg(F.sum(duration).alias("active"))
    )
    return join_null_safe(recurring, active_time, keys).select(
        *keys,
        "occurrences",
        "first_start",
        "last_end",
        micros_to_hours(micros_between(col("first_start"), col("last_end"))).alias(
            "span_hours"
        ),
        micros_to_hours(col("active")).alias("active_hours"),
        micros_to_hours(col("longest")).alias("longest_hours"),
    )


def build_revision_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each occurrence, with a validity interval per state.

    Each state uses only the snapshots with its own timestamp. Consecutive duplicates are dropped.
    """
    tracked_cols = ["effect", "header", "end", "n_stops"]
    timestamp = col("stamp")
    state = struct(*tracked_cols)
    day_bucket = timestamp.cast("date")
    timestamped = snapshots.filter(timestamp.isNotNull()).withColumn(
        "wording", alert_text_struct()
    )
    states = checkpoint(
        aggregate_occurrences(timestamped, [*OCCURRENCE_KEY, "stamp"]).drop("cause")
    )

    previous = max_before(struct(timestamp, state.alias("state")))
    changes = checkpoint(
        with_running_aggregates(
            states, OCCURRENCE_KEY, "stamp", day_bucket, previous=previous
        )
        .filter(~col("previous.state").eqNullSafe(state))
        .drop("previous")
    )
    revisions = with_running_aggregates(
        changes,
        OCCURRENCE_KEY,
        "stamp",
        day_bucket,
        earlier=sum_before(lit(1)),
        later=min_after(timestamp),
    )
    return revisions.select(
        *OCCURRENCE_KEY,
        (col("earlier") + 1).cast("int").alias("revision"),
        timestamp.alias("valid_from"),
        col("later").alias("valid_to"),
        *tracked_cols,
    )


def count_stop_alert_days(
    snapshots: DataFrame, alerts: DataFrame, period: DateRange
) -> DataFrame:
    """Count the affected days and the longest run of consecutive days per stop and effect.

    Alerts are pre-aggregated by start day, so each stop and effect has at most one row per date.
    """
    keys = ["stop_id", "effect"]
    spans = with_overlap_dates(filter_valid_periods(alerts), period)
    by_first_day = (
        join_affected_stops(
            snapshots, spans.select(*OCCURRENCE_KEY, "effect", "first_day", "last_day")
        )
        .groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"), count("*").alias("occurrences"))
    )
    stop_window = Window.partitionBy(keys).orderBy("first_day")
    previous_max_day = F.max("last_day").over(
        stop_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        by_first_day.withColumn(
            "after_gap", datediff("first_day", previous_max_day) > 1
        )
        .withColumn("run", count_if("after_gap").over(stop_window))
        .groupBy(*keys, "run")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            (datediff(F.max("last_day"), F.min("first_day")) + 1)
            .cast("long")
            .alias("days"),
        )
    )
    return runs.groupBy(keys).agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("days").alias("days"),
        F.max("days").alias("longest_run_days"),
    )


def cluster_disruptions(snapshots: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find connected components of occurrences that overlap in time and share an id or a stop.

    To avoid a pairwise self-join, overlapping periods are merged per id and per stop. The merged
    intervals are the nodes of a far smaller graph, in which each occurrence adds edges from the
    interval of its id to those of its stops.
    """
    periods = checkpoint(alerts.select(*OCCURRENCE_KEY, "end"))
    id_link = concat(lit("id "), col("id").cast("string"))
    stop_link = concat(lit("stop "), col("stop_id"))
    stop_periods = checkpoint(
        join_affected_stops(snapshots, periods).select(
            "id", "start", "end", stop_link.alias("link")
        )
    )
    id_periods = periods.withColumn("link", id_link)

    node = concat_ws(" ", col("stretch").cast("string"), "link").alias("node")
    merged = group_overlapping_periods(
        stop_periods.unionByName(id_periods.select(stop_periods.columns)), ["link"]
    )
    nodes = checkpoint(merged.select("link", "start", node))
    edges = (
        stop_periods.join(nodes, ["link", "start"])
        .select(id_link.alias("link"), "start", col("node").alias("neighbour"))
        .join(nodes, ["link", "start"])
        .select("node", "neighbour")
    )

    members = with_components(id_periods.join(nodes, ["link", "start"]), edges)
    members = checkpoint(members.select(*OCCURRENCE_KEY, "end", "component"))
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_alert_id"),
        F.min("start").alias("cluster_start"),
        F.max("end").alias("cluster_end"),
        count("*").alias("cluster_size"),
        count_distinct("route_id").alias("cluster_routes"),
    )
    return members.join(broadcast_if_small(clusters), "component").drop(
        "component", "end"
    )
