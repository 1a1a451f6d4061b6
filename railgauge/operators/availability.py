"""Alternative availability metrics: policy sweeps, time-based and point-in-time views."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from railgauge.functions import alert_rules
from railgauge.functions.arithmetic import floor_div, percent, rounded_percent
from railgauge.functions.clock import (
    DAY,
    MICROS,
    last_day_before,
    micros_between,
    midnight,
)
from railgauge.functions.dates import month_start
from railgauge.operators import status
from railgauge.operators.alerts import (
    OCCURRENCE_KEY,
    alert_occurrences,
    compact_snapshots,
    eligible_alerts,
    tracked_snapshots,
    unpack_alert_text,
    filter_valid_periods,
    alert_text_struct,
)
from railgauge.operators.periods import make_periods_disjoint
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, DateRange, Settings


def sweep_availability_policies(
    alerts: DataFrame,
    period: DateRange,
    min_hours: Sequence[int] = (1, 6, 12, 24, 48),
    min_stops: Sequence[int] = (1, 3, 5),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each route's availability for every combination of duration and stop thresholds.

    Alerts that satisfy the same set of policies are first reduced to their top-priority claims.
    Only those, a few per route and day, are then exploded into one row per policy.
    """

    def policy_struct(hours: int, stops: int) -> Column:
        return struct(lit(hours).alias("min_hours"), lit(stops).alias("min_stops"))

    def policy_if_met(hours: int, stops: int) -> Column:
        meets_thresholds = alert_rules.lasts_at_least(
            hours
        ) & alert_rules.spans_at_least(stops)
        return when(meets_thresholds, policy_struct(hours, stops))

    grid = list(product(min_hours, min_stops))
    keys = ["min_hours", "min_stops", "route_id"]
    candidates = checkpoint(
        alerts.filter(
            alert_rules.affects_trains(settings)
            & alert_rules.is_service_alert(settings)
        )
        .withColumn("header", lit(None).cast("string"))
        .withColumn(
            "policies", array_compact(array(*[policy_if_met(*pair) for pair in grid]))
        )
    )
    eligible_counts = (
        candidates.groupBy("route_id", "policies")
        .count()
        .select("route_id", "count", inline("policies"))
        .groupBy(keys)
        .agg(F.sum("count").alias("eligible_alerts"))
    )
    overlapping = status.with_overlap_dates(candidates, period)
    affected_days = (
        status.select_top_priority_claims(
            overlapping, ["route_id", "policies"], settings
        )
        .select("route_id", "date", "claim", inline("policies"))
        .groupBy(*keys, "date")
        .agg(F.min("claim")["effect"].alias("effect"))
        .groupBy(keys)
        .agg(count("effect").alias("affected_days"))
    )
    normal_days = period.days - zeroifnull("affected_days")
    return (
        status.get_tracked_routes(alerts.sparkSession, settings)
        .select("route_id", inline(array(*[policy_struct(*pair) for pair in grid])))
        .join(eligible_counts, keys, "left")
        .join(affected_days, keys, "left")
        .select(
            *keys,
            zeroifnull("eligible_alerts").alias("eligible_alerts"),
            normal_days.alias("normal_days"),
            rounded_percent(normal_days, lit(period.days)).alias("availability_pct"),
        )
    )


def compute_monthly_availability(
    alerts: DataFrame, period: DateRange, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute day-based and time-based availability per route and month."""
    eligible = checkpoint(eligible_alerts(alerts, settings))
    clipped_periods = eligible.filter(col("effect").isNotNull()).select(
        "route_id",
        greatest("start", midnight(period.first)).alias("start"),
        least("end", midnight(date_add(lit(period.last), 1))).alias("end"),
    )
    months = sequence(
        month_start(col("start").cast("date")),
        month_start(last_day_before(col("end"))),
        expr("INTERVAL 1 MONTH"),
    )
    micros_in_month = micros_between(
        greatest("start", midnight(col("month"))),
        least("end", midnight(add_months("month", 1))),
    )
    disrupted_time = (
        make_periods_disjoint(filter_valid_periods(clipped_periods), ["route_id"])
        .withColumn("month", explode(months))
        .groupBy("route_id", "month")
        .agg(floor_div(F.sum(micros_in_month), MICROS).alias("disrupted_sec"))
    )
    total_sec = col("days") * DAY
    return (
        status.daily_status(eligible, period, settings)
        .groupBy("route_id", month_start("date").alias("month"))
        .agg(count("*").alias("days"), count_if(isnull("effect")).alias("normal_days"))
        .join(disrupted_time, ["route_id", "month"], "left")
        .fillna(0, ["disrupted_sec"])
        .withColumns(
            {
                "day_availability_pct": percent(col("normal_days"), col("days")),
                "time_availability_pct": percent(
                    total_sec - col("disrupted_sec"), total_sec
                ),
            }
        )
    )


def build_point_in_time_occurrences(
    snapshots: DataFrame, period: DateRange
) -> DataFrame:
    """Return each occurrence's start-of-day versions, valid from ``known_from`` to ``known_to``.

    Revisions are pre-aggregated per day before the running aggregates, so an occurrence has at
    most one row per date of the period, however many snapshots it has.
    """
    known_from = greatest(date_add(col("stamp").cast("date"), 1), lit(period.first))
    published = (
        snapshots.filter(col("stamp").isNotNull())
        .withColumn("known_from", known_from)
        .filter(col("known_from") <= period.last)
    )
    stops_first_seen = (
        published.filter(col("stop_id").isNotNull())
        .groupBy(*OCCURRENCE_KEY, col("stop_id").alias("new_stop"))
        .agg(F.min("known_from").alias("known_from"))
    )
    daily_updates = (
        published.select(
            *OCCURRENCE_KEY, "known_from", alert_text_struct().alias("wording"), "end"
        )
        .unionByName(stops_first_seen, allowMissingColumns=True)
        .groupBy(*OCCURRENCE_KEY, "known_from")
        .agg(
            F.max("wording").alias("wording"),
            F.max("end").alias("end"),
            count("new_stop").alias("new_stops"),
        )
    )
    occurrence_window = Window.partitionBy(OCCURRENCE_KEY).orderBy("known_from")
    return unpack_alert_text(
        daily_updates.select(
            *OCCURRENCE_KEY,
            "known_from",
            date_sub(lead("known_from").over(occurrence_window), 1).alias("known_to"),
            F.max("wording").over(occurrence_window).alias("wording"),
            F.max("end").over(occurrence_window).alias("end"),
            F.sum("new_stops").over(occurrence_window).alias("n_stops"),
        )
    )


def compare_advance_and_final_status(
    snapshots: DataFrame, period: DateRange, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each day's final status with the status published before the day began."""
    snapshots = checkpoint(compact_snapshots(tracked_snapshots(snapshots, settings)))
    versions = build_point_in_time_occurrences(snapshots, period)
    clipped_versions = status.with_overlap_dates(
        eligible_alerts(versions, settings), period
    ).withColumns(
        {
            "first_day": greatest("first_day", "known_from"),
            "last_day": least("last_day", "known_to"),
        }
    )
    advance_status = status.select_top_priority_claims(
        clipped_versions, ["route_id"], settings
    ).select(*status.ROUTE_DAY_KEY, col("claim.effect").alias("known_effect"))
    known_effect = col("known_effect")
    final_effect = col("effect")
    outcome = (
        when(known_effect.isNull() & final_effect.isNull(), "normal")
        .when(known_effect.isNull(), "unannounced")
        .when(final_effect.isNull(), "withdrawn")
        .when(known_effect == final_effect, "announced")
        .otherwise("changed")
    )
    return (
        status.daily_status(alert_occurrences(snapshots, settings), period, settings)
        .join(advance_status, status.ROUTE_DAY_KEY, "left")
        .select(
            *status.ROUTE_DAY_KEY,
            known_effect,
            final_effect.alias("final_effect"),
            outcome.alias("outcome"),
        )
    )
