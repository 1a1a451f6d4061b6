"""Journey metrics: ride times between stops and transfer waits between routes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    posexplode,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railgauge.functions.dates import month_start, week_start
from railgauge.functions.lines import is_reported_line
from railgauge.operators.delays import DELAY_COLUMN
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.percentiles import build_histogram, percentile_aggregates
from railgauge.operators.run_order import get_latest_reports
from railgauge.operators.runs import RUN_KEY
from railgauge.settings import DEFAULTS, Settings

_STOP_DAY_KEY = ["service_date", "stop_id"]
_TRANSFER_KEY = ["stop_id", "from_route_id", "to_route_id", "to_direction_id"]
_WAIT_COUNTS_SCHEMA = """
    stop_id string, from_route_id string, to_route_id string, to_direction_id boolean,
    kind string, seconds array<bigint>, n array<bigint>
"""


def compute_stop_pair_ride_times(
    delays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly planned (p50) and actual (p50, p90) ride times for each stop pair on a line.

    Reports are deduplicated to the latest per call before a run's calls are paired, so the number
    of pairs depends on the length of the line rather than on reporting frequency.

    Runs are partitioned by line, direction and week, and each task pre-aggregates its rides into
    counts per distinct duration. Only those counts are shuffled or sorted, never individual rides.
    """
    calls, run_window = get_latest_reports(
        delays.where(is_reported_line(settings)).withColumn(
            "week", week_start("service_date")
        ),
        RUN_KEY,
        recency=["stop_timestamp", DELAY_COLUMN, "stop_id"],
        by=["line", "direction_id", "week"],
    )
    earlier_calls = collect_list(
        struct("stop_timestamp", DELAY_COLUMN, "stop_id")
    ).over(run_window.rowsBetween(Window.unboundedPreceding, -1))
    actual_sec = col("stop_timestamp") - col("board.stop_timestamp")
    planned_sec = actual_sec - (col(DELAY_COLUMN) - col("board")[DELAY_COLUMN])
    ride_times = (
        calls.withColumns(
            {"earlier": earlier_calls, "month": month_start("service_date")}
        )
        .withColumn("board", explode("earlier"))
        .where((actual_sec >= 0) & (col("board.stop_id") != col("stop_id")))
        .withColumns(
            {"from_stop_id": col("board.stop_id"), "to_stop_id": col("stop_id")}
        )
        .select(
            "*", posexplode(array(planned_sec, actual_sec)).alias("kind", "seconds")
        )
    )
    group_keys = ["line", "direction_id", "from_stop_id", "to_stop_id", "month"]
    is_actual = col("kind") == 1
    seconds = col("seconds")
    percentiles = {"ride_p50_sec": 50, "ride_p90_sec": 90}
    return (
        build_histogram(ride_times, [*group_keys, "kind"], "seconds")
        .repartition(*group_keys)
        .groupBy(group_keys)
        .agg(
            F.sum(when(is_actual, col("n"))).alias("rides"),
            *percentile_aggregates(
                when(~is_actual, seconds), {"planned_p50_sec": 50}, counted=True
            ),
            *percentile_aggregates(when(is_actual, seconds), percentiles, counted=True),
        )
    )


def _find_transfer_stops(reports: DataFrame, calls: DataFrame) -> DataFrame:
    """Return stop-days where a transfer is possible: those with 2+ observed or scheduled routes."""
    stop_routes = reports.select(*_STOP_DAY_KEY, "route_id").union(
        calls.select(*_STOP_DAY_KEY, "route_id")
    )
    route_counts = stop_routes.distinct().groupBy(_STOP_DAY_KEY).count()
    return broadcast_if_small(route_counts.where(col("count") > 1).drop("count"))


def _count_waits(arrivals: DataFrame, calls: DataFrame) -> DataFrame:
    """Count transfers as ``n`` by transfer key, ``kind`` and wait in ``seconds``.

    A transfer counts either as ``stranded``, or once as ``planned`` and once as ``real``. Transfers
    far outnumber arrivals, so they are never materialized as rows. Each task processes one stop-day
    at a time, finds the next trains by binary search, and returns only the counts.
    """
    schema = StructType.fromDDL(_WAIT_COUNTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    target_keys = ["route_id", "direction_id"]

    # Nested functions are pickled by value, so executors do not need this package installed.
    def group_arrays(
        table: pa.Table, keys: list[str], *columns: str
    ) -> dict[tuple, np.ndarray]:
        grouped = table.group_by(keys, use_threads=False).aggregate(
            [(c, "list") for c in columns]
        )
        return {
            tuple(key.values()): np.stack(
                [grouped[f"{c}_list"][index].values for c in columns]
            )
            for index, key in enumerate(grouped.select(keys).to_pylist())
        }

    def count_by_wait(
        train_times: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            train_times[np.searchsorted(train_times, starts)] - starts,
            return_counts=True,
        )

    def count_transfers(
        stop_day: tuple[pa.Scalar, ...], observed: pa.Table, scheduled: pa.Table
    ) -> pa.Table:
        arrivals_by_route, rows = (
            group_arrays(observed, ["route_id"], "seen", "due"),
            [],
        )
        actual_by_target = group_arrays(observed, target_keys, "seen")
        for target, times in group_arrays(
            scheduled, target_keys, "scheduled_epoch"
        ).items():
            planned = np.unique(times)
            actual = np.unique(actual_by_target.get(target, times[:0]))
            for (from_route,), (arrival_ts, scheduled_ts) in arrivals_by_route.items():
                is_planned = scheduled_ts <= planned[-1]
                if from_route == target[0] or not is_planned.any():
                    continue
                is_completed = is_planned & (
                    arrival_ts <= actual[-1] if len(actual) else False
                )
                transfer_key = stop_day[1].as_py(), from_route, *target
                rows += [
                    (
                        *transfer_key,
                        "stranded",
                        [0],
                        [is_planned.sum() - is_completed.sum()],
                    ),
                    (
                        *transfer_key,
                        "planned",
                        *count_by_wait(planned, scheduled_ts[is_completed]),
                    ),
                    (
                        *transfer_key,
                        "real",
                        *count_by_wait(actual, arrival_ts[is_completed]),
                    ),
                ]
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return pa.Table.from_pylist(records, arrow_schema)

    return (
        arrivals.groupBy(_STOP_DAY_KEY)
        .cogroup(calls.groupBy(_STOP_DAY_KEY))
        .applyInArrow(count_transfers, schema)
        .select(*_TRANSFER_KEY, "kind", inline(arrays_zip("seconds", "n")))
        .groupBy(*_TRANSFER_KEY, "kind", "seconds")
        .agg(F.sum("n").alias("n"))
    )


def compute_transfer_waits(delays: DataFrame, timetable: DataFrame) -> DataFrame:
    """Compute actual and planned transfer waits per stop, route pair and onward direction.

    An arrival has one transfer to each other route and direction still scheduled at its stop that
    day. The transfer counts as ``stranded`` if no such train was observed there afterwards.
    """
    reports = delays.dropna(subset=["stop_sequence", "stop_id", "route_id"])
    calls = timetable.select(
        *_STOP_DAY_KEY, "route_id", "direction_id", "scheduled_epoch"
    ).dropna()
    transfer_stops = _find_transfer_stops(reports, calls)
    latest_reports, _ = get_latest_reports(
        reports.join(transfer_stops, _STOP_DAY_KEY, "left_semi"),
        [*_STOP_DAY_KEY, "trip_id", "route_id", "direction_id"],
        recency=["stop_timestamp", DELAY_COLUMN],
        by=_STOP_DAY_KEY,
    )
    arrival_ts = col("stop_timestamp")
    time_cols = arrival_ts.alias("seen"), (arrival_ts - col(DELAY_COLUMN)).alias("due")
    arrivals = latest_reports.select(
        *_STOP_DAY_KEY, "route_id", "direction_id", *time_cols
    )

    def when_kind(column: str, *kinds: str) -> Column:
        return when(col("kind").isin(*kinds), col(column))

    percentiles = {"wait_p50_sec": 50, "wait_p90_sec": 90}
    return (
        _count_waits(arrivals, calls.join(transfer_stops, _STOP_DAY_KEY, "left_semi"))
        .groupBy(_TRANSFER_KEY)
        .agg(
            F.sum(when_kind("n", "stranded", "real")).alias("transfers"),
            F.sum(when_kind("n", "stranded")).alias("stranded"),
            *percentile_aggregates(
                when_kind("seconds", "planned"), {"planned_p50_sec": 50}, counted=True
            ),
            *percentile_aggregates(
                when_kind("seconds", "real"), percentiles, counted=True
            ),
        )
    )
