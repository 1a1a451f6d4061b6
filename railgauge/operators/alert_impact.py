"""Compare alerts with the arrival delays on their routes.

A route has many alerts and far more arrivals, so the two are never joined row to row. One side
is first reduced, in wall-clock order, to running totals or to disjoint intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    posexplode,
    struct,
    try_divide,
    when,
)

from railgauge.functions.alert_rules import (
    is_service_alert,
    affects_trains,
    train_directions,
)
from railgauge.functions.arithmetic import floor_div
from railgauge.functions.clock import DAY, ceil_wall_second, epoch_to_wall_second
from railgauge.operators.alerts import OCCURRENCE_KEY, filter_valid_periods
from railgauge.operators.delays import DELAY_COLUMN
from railgauge.operators.periods import flag_covered
from railgauge.operators.punctuality import is_late
from railgauge.operators.scans import with_running_aggregates, sum_before
from railgauge.scratch import checkpoint, stage
from railgauge.settings import DEFAULTS, Settings

_ROUTE_DIRECTION_KEY = ["route_id", "direction_id"]
_ROUTE_DIRECTION_TIME_KEY = [*_ROUTE_DIRECTION_KEY, "wall_second"]


def _running_totals_before(
    delays: DataFrame, boundaries: DataFrame, settings: Settings
) -> DataFrame:
    """Return arrival count ``n`` and ``total`` delay before each boundary, per route direction."""
    arrival_second = epoch_to_wall_second(
        col("stop_timestamp"), settings.time_zone
    ).alias("wall_second")
    per_second = stage(
        delays.select(*_ROUTE_DIRECTION_KEY, arrival_second, DELAY_COLUMN)
        .unionByName(
            boundaries.select(_ROUTE_DIRECTION_TIME_KEY), allowMissingColumns=True
        )
        .groupBy(_ROUTE_DIRECTION_TIME_KEY)
        .agg(
            count(DELAY_COLUMN).alias("arrivals"),
            F.sum(DELAY_COLUMN).alias("delay"),
            bool_or(isnull(DELAY_COLUMN)).alias("asked"),
        ),
        "arrival-seconds",
    )
    aggregates = {"n": sum_before(col("arrivals")), "total": sum_before(col("delay"))}
    day_bucket = floor_div(col("wall_second"), DAY)
    running_totals = with_running_aggregates(
        per_second, _ROUTE_DIRECTION_KEY, "wall_second", day_bucket, **aggregates
    )
    return running_totals.filter("asked").select(
        *_ROUTE_DIRECTION_TIME_KEY, *aggregates
    )


def alert_delay_impact(
    delays: DataFrame,
    alerts: DataFrame,
    days_before: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the route's mean delay while each alert was active and in the days before it began.

    Both come from differences of running totals at three boundaries, whatever the alert's duration.
    """
    start_second = ceil_wall_second(col("start"))
    end_second = ceil_wall_second(col("end"))
    boundary_seconds = array(start_second - days_before * DAY, start_second, end_second)
    boundaries = (
        checkpoint(filter_valid_periods(alerts).select(*OCCURRENCE_KEY, "end"))
        .withColumn("occurrence", struct(*OCCURRENCE_KEY))
        .withColumn("direction_id", explode(train_directions(col("direction_id"))))
        .select(
            "occurrence",
            *_ROUTE_DIRECTION_KEY,
            posexplode(boundary_seconds).alias("mark", "wall_second"),
        )
    )

    def interval_delta(running_col: str, start_index: int) -> Column:
        sign = when(col("mark") == start_index, -1).when(
            col("mark") == start_index + 1, 1
        )
        return F.sum(sign * col(running_col))

    def interval_metrics(name: str, start_index: int) -> list[Column]:
        n = interval_delta("n", start_index)
        total = interval_delta("total", start_index)
        return [n.alias(f"n_{name}"), try_divide(total, n).alias(f"mean_{name}_sec")]

    return (
        boundaries.join(
            _running_totals_before(delays, boundaries, settings),
            _ROUTE_DIRECTION_TIME_KEY,
        )
        .select("occurrence.*", "mark", "n", "total")
        .groupBy(OCCURRENCE_KEY)
        .agg(
            *interval_metrics("during", start_index=1),
            *interval_metrics("before", start_index=0),
        )
    )


def unexplained_lateness(
    delays: DataFrame, alerts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the severely late arrivals not covered by an active alert, per line and day.

    Alerts below the duration and stop thresholds are included: they do not set a day's status,
    but they still inform riders.
    """
    arrival_second = epoch_to_wall_second(col("stop_timestamp"), settings.time_zone)
    arrivals = stage(
        delays.filter(col("route_id").isin(*settings.alert_routes))
        .withColumn("wall_second", when(is_late(settings), arrival_second))
        .groupBy("service_date", "line", *_ROUTE_DIRECTION_TIME_KEY)
        .count(),
        "late-seconds",
    )
    service_alerts = (
        filter_valid_periods(alerts)
        .filter(affects_trains(settings) & is_service_alert(settings))
        .withColumn("direction_id", explode(train_directions(col("direction_id"))))
    )

    def count_arrivals_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_late_arrival = isnotnull("wall_second")
    return (
        flag_covered(arrivals, service_alerts, _ROUTE_DIRECTION_KEY)
        .groupBy("service_date", "line")
        .agg(
            F.sum("count").alias("arrivals"),
            count_arrivals_if(is_late_arrival).alias("late_arrivals"),
            count_arrivals_if(is_late_arrival & ~col("covered")).alias(
                "unexplained_arrivals"
            ),
        )
    )
