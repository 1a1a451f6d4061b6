"""Detect disrupted service days from train data alone, to catch those that no alert reported."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    lit,
    median,
    try_divide,
    when,
)

from railgauge.functions.alert_rules import effect_in
from railgauge.functions.dates import weekday
from railgauge.models.training import HOLDOUT_FROM, SEED, repartition_deterministically
from railgauge.operators import delays
from railgauge.operators.schedule import (
    SERVICE_KEY,
    Schedule,
    packed_roster,
    get_service_calls,
    get_service_days,
)
from railgauge.operators.status import ROUTE_DAY_KEY
from railgauge.settings import DEFAULTS, Settings

# Placeholder for missing feature values. Trees can split it off from all real values.
_MISSING_SENTINEL = -1e6


def _observed_stats(
    events: DataFrame, schedule: Schedule, settings: Settings
) -> DataFrame:
    """Aggregate observed service counts and mean delay per route and date."""
    roster = packed_roster(schedule.trips, schedule.calendar, settings)
    delay = col(delays.DELAY_COLUMN)
    valid_delay = when(col("rostered") & delays.is_plausible(delay, settings), delay)
    return (
        delays.flag_rostered(delays.with_arrival_delay(events, settings), roster)
        .groupBy("route_id", col("service_date").alias("date"))
        .agg(
            count("*").alias("seen_calls"),
            _approx_distinct("trip_id").alias("seen_trips"),
            _approx_distinct("stop_id").alias("seen_stops"),
            count_if(~col("rostered")).alias("added_calls"),
            try_divide(F.sum(valid_delay), count(valid_delay)).alias("mean_delay"),
        )
    )


def _scheduled_stats(schedule: Schedule, settings: Settings) -> DataFrame:
    """Aggregate scheduled counts per route and date, taking the maximum across active versions."""
    return (
        get_service_calls(schedule, settings)
        .groupBy(SERVICE_KEY)
        .agg(
            count("*").alias("calls"),
            _approx_distinct("trip_id").alias("trips"),
            _approx_distinct("stop_id").alias("stops"),
        )
        .join(get_service_days(schedule.calendar), SERVICE_KEY)
        .groupBy("route_id", col("service_date").alias("date"), "static_version_key")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("trips").alias("trips"),
            F.max("stops").alias("stops"),
        )
        .groupBy(ROUTE_DAY_KEY)
        .agg(
            *[
                F.max(name).alias(f"planned_{name}")
                for name in ("calls", "trips", "stops")
            ]
        )
    )


def _approx_distinct(column: str) -> Column:
    return approx_count_distinct(column)


def _features() -> dict[str, Column]:
    """Build features, mostly ratios to the route's weekday median, so one model fits all routes."""
    route_weekday_window = Window.partitionBy("route_id", weekday("date"))

    def normalize_by_median(metric: Column) -> Column:
        return try_divide(metric, median(metric).over(route_weekday_window))

    features = {
        "calls_delivered": try_divide("seen_calls", "planned_calls"),
        "trips_delivered": try_divide("seen_trips", "planned_trips"),
        "added_share": try_divide("added_calls", "seen_calls"),
        "extra_delay": col("mean_delay")
        - median("mean_delay").over(route_weekday_window),
    }
    for prefix in ("seen", "planned"):
        features[f"{prefix}_trips"] = normalize_by_median(col(f"{prefix}_trips"))
        features[f"{prefix}_stops"] = normalize_by_median(col(f"{prefix}_stops"))
        features[f"{prefix}_length"] = normalize_by_median(
            try_divide(f"{prefix}_calls", f"{prefix}_trips")
        )
    return features


def detect_disruptions(
    daily_status: DataFrame,
    events: DataFrame,
    schedule: Schedule,
    holdout_from: date = HOLDOUT_FROM,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict a disruption score from 0 to 1 for each route and date in the holdout set.

    Alerts only provide labels, and a random forest is trained on the earlier dates. The score is
    the fraction of disrupted days in the leaves that a day falls into.
    """
    features = _features()
    route_days, _ = repartition_deterministically(
        daily_status.join(
            _observed_stats(events, schedule, settings), ROUTE_DAY_KEY, "left"
        )
        .join(_scheduled_stats(schedule, settings), ROUTE_DAY_KEY, "left")
        .select(
            *ROUTE_DAY_KEY,
            effect_in(settings.masking_effects).alias("disrupted"),
            *[
                coalesce(value, lit(_MISSING_SENTINEL)).alias(name)
                for name, value in features.items()
            ],
        ),
        *ROUTE_DAY_KEY,
    )
    route_days = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(route_days)
    training = route_days.filter(col("date") < holdout_from)
    holdout = route_days.filter(col("date") >= holdout_from)
    if training.isEmpty():
        return holdout.select(*ROUTE_DAY_KEY, "disrupted", lit(0.0).alias("score"))
    model = RandomForestRegressor(
        numTrees=100,
        maxDepth=6,
        minInstancesPerNode=5,
        predictionCol="score",
        seed=SEED,
    ).fit(training.withColumn("label", col("disrupted").cast("double")))
    return model.transform(holdout).select(*ROUTE_DAY_KEY, "disrupted", "score")
