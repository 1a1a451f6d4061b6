"""Impute arrivals at the scheduled stops of a run that are missing from the feed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from railgauge.functions.clock import DAY

_CALL_KEY = ["service_date", "trip_id", "stop_sequence"]
_SCHEDULED_COLUMNS = ["line", "stop_id", "due"]
_NEAREST_COLUMN_TYPES = {
    "source": "string",
    **dict.fromkeys(
        ["before_due", "before_delay", "after_due", "after_delay"], "bigint"
    ),
}
# Each date's runs are hashed into buckets. A task holds one bucket in memory at a time.
_BUCKETS_PER_DATE = 4
# Multiplying two values of this type cannot overflow.
_WIDE_DECIMAL_TYPE = "decimal(18, 0)"


def _interpolate_delay(before: Column, after: Column, due: Column) -> Column:
    """Linearly interpolate the delay between two observed calls, floored and clamped to their range."""
    span = after["due"] - before["due"]
    elapsed = least(greatest(due - before["due"], lit(0)), span)
    numerator = (after["delay"] - before["delay"]).cast(
        _WIDE_DECIMAL_TYPE
    ) * elapsed.cast(_WIDE_DECIMAL_TYPE)
    delta = call_function("div", numerator - pmod(numerator, span), span)
    return before["delay"] + when(span > 0, delta).otherwise(0)


def _with_nearest_observed(calls: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the scheduled time and delay of the nearest observed call before and after each call.

    An observed call is its own neighbour. If only one side has a neighbour, it is used for both.
    Runs with no observed calls are dropped.
    """

    # Nested so that they are pickled by value, as executors may not have this package installed.
    def with_index_columns(table: pa.Table, trip_ids: pa.Array) -> pa.Table:
        run_idx = pc.index_in(table["trip_id"], trip_ids).cast(pa.int64())
        sort_key = pc.add(pc.multiply(run_idx, 2**32), table["stop_sequence"])
        return (
            table.append_column("run", run_idx)
            .append_column("place", sort_key)
            .filter(run_idx.is_valid())
        )

    def sort_and_deduplicate(scheduled: pa.Table, num_runs: int) -> pa.Table:
        run_idx = scheduled["run"].to_numpy()
        version = scheduled["static_version_key"].to_numpy()
        latest_version = np.full(num_runs, np.iinfo(np.int64).min)
        np.maximum.at(latest_version, run_idx, version)
        order = [(name, "ascending") for name in ("place", *_SCHEDULED_COLUMNS)]
        scheduled = scheduled.filter(version == latest_version[run_idx]).sort_by(
            order, null_placement="at_start"
        )
        return scheduled.filter(
            np.diff(scheduled["place"].to_numpy(), append=num_runs * 2**32) != 0
        )

    def match_nearest(scheduled: pa.Table, reported: pa.Table) -> pa.Table:
        trip_ids = reported["trip_id"].unique()
        scheduled = sort_and_deduplicate(
            with_index_columns(scheduled, trip_ids), len(trip_ids)
        )
        reports_by_call = with_index_columns(reported, trip_ids).group_by(
            "place", use_threads=False
        )
        latest = reports_by_call.aggregate([("seen", "max")])
        observed_time = latest["seen_max"].take(
            pc.index_in(scheduled["place"], latest["place"])
        )
        run_idx = scheduled["run"].to_numpy()
        due = scheduled["due"].to_numpy()
        is_observed = observed_time.is_valid().to_numpy()
        delay = observed_time.fill_null(0).to_numpy() - due

        row_idx = np.arange(len(scheduled))
        before = np.maximum.accumulate(np.where(is_observed, row_idx, 0))
        after = np.minimum.accumulate(
            np.where(is_observed, row_idx, len(row_idx) - 1)[::-1]
        )[::-1]
        has_before, has_after = (
            is_observed[idx] & (run_idx[idx] == run_idx) for idx in (before, after)
        )
        before, after = np.where(has_before, before, after), np.where(
            has_after, after, before
        )
        source_labels = pa.array(["carried", "interpolated", "observed"])
        source = source_labels.take(np.where(is_observed, 2, has_before & has_after))
        nearest_cols = [source, due[before], delay[before], due[after], delay[after]]
        base = scheduled.select(_CALL_KEY + _SCHEDULED_COLUMNS)
        matched = pa.table(
            base.columns + nearest_cols, [*base.column_names, *_NEAREST_COLUMN_TYPES]
        )
        return matched.filter(has_before | has_after)

    bucket = unix_date("service_date") * _BUCKETS_PER_DATE + pmod(
        xxhash64("trip_id"), lit(_BUCKETS_PER_DATE)
    )
    grouped_calls, grouped_reports = (
        df.groupBy(bucket.alias("share")) for df in (calls, reports)
    )
    fields = [
        *calls.select(_CALL_KEY + _SCHEDULED_COLUMNS).dtypes,
        *_NEAREST_COLUMN_TYPES.items(),
    ]
    return grouped_calls.cogroup(grouped_reports).applyInArrow(
        match_nearest, ", ".join(map(" ".join, fields))
    )


def reconstruct_arrivals(delays: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return every timed call of each observed run, with its delay and the source of that delay.

    Each run uses the latest version of its trip. A reported call is ``observed`` and uses its
    latest report. A call between two observed calls is ``interpolated`` by scheduled time. Calls
    before the first or after the last are filled with the nearest delay and marked ``carried``.

    Reports and calls are shuffled once each and cogrouped into Arrow tables of many whole runs.
    Times are stored as offsets from the start of the service date. With the date column first, the
    rest of a call's row is then identical across days and compresses better.
    """
    day_start = zeroifnull(unix_date("service_date")).cast("long") * DAY
    reports = delays.dropna(subset=["stop_sequence", "stop_timestamp"]).select(
        *_CALL_KEY, (col("stop_timestamp") - day_start).alias("seen")
    )
    timed_calls = timetable.dropna(
        subset=["stop_sequence", "scheduled_epoch", "static_version_key"]
    )
    calls = timed_calls.select(
        "service_date",
        (col("scheduled_epoch") - day_start).alias("due"),
        "stop_sequence",
        "static_version_key",
        "trip_id",
        "line",
        "stop_id",
    )
    before, after = (
        struct(*(col(f"{side}_{name}").alias(name) for name in ("due", "delay")))
        for side in ("before", "after")
    )
    due = col("due")
    return (
        _with_nearest_observed(calls, reports)
        .withColumn("delay_sec", _interpolate_delay(before, after, due))
        .select(
            *_CALL_KEY,
            "line",
            "stop_id",
            "source",
            "delay_sec",
            (day_start + due + col("delay_sec")).alias("arrival_epoch"),
        )
    )
