"""Trace knock-on delays to their origin through a run's earlier stops and preceding trains."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railgauge.functions.lines import is_reported_line
from railgauge.operators.delays import DELAY_COLUMN
from railgauge.operators.runs import RUN_KEY
from railgauge.settings import DEFAULTS, Settings

# An arrival and its cause always share this key, so each group can be processed independently.
_DAY_DIRECTION_KEY = ["service_date", "direction_id"]
_TIMESTAMP_COLUMN = "stop_timestamp"
_ORIGIN_COLUMNS = [*RUN_KEY, "stop_sequence", "stop_id", _TIMESTAMP_COLUMN]
_LINK_COLUMNS = ["run", "node", "cause"]
_TOTAL_COLUMNS = ["arrivals", "runs", "total_delay_sec", "last_timestamp"]


def _build_schema_ddl(df: DataFrame, bigint_cols: list[str]) -> str:
    fields = [*df.dtypes, *((name, "bigint") for name in bigint_cols)]
    return ", ".join(f"{name} {dtype}" for name, dtype in fields)


def find_late_arrival_causes(
    delays: DataFrame, settings: Settings = DEFAULTS, max_headway_sec: int = 900
) -> DataFrame:
    """Return late arrivals with ``run`` and ``node`` IDs and a nullable ``cause`` node ID.

    Reports are deduplicated to the latest per call. The cause is the run's previous arrival, if it
    was late and has an earlier timestamp. Otherwise it is the most recent earlier arrival at the
    platform, if that was late and within ``max_headway_sec``.

    In both cases the cause has the same date and direction. Reports are shuffled once on that key,
    and each task holds one group in memory at a time. Node IDs start at 0 within each group.
    """
    late_sec = settings.late_sec

    # Nested functions are pickled by value, so executors do not need this package installed.
    def encode_keys(table: pa.Table, *columns: str) -> np.ndarray:
        codes = np.zeros(len(table), np.int64)
        for column in columns:
            encoded = (
                table[column].combine_chunks().dictionary_encode(null_encoding="encode")
            )
            rank = np.argsort(
                pc.array_sort_indices(encoded.dictionary, null_placement="at_start")
            )
            codes = codes * len(rank) + rank[encoded.indices.to_numpy()]
        return codes

    def flag_key_changes(
        order: np.ndarray, key_a: np.ndarray, key_b: np.ndarray
    ) -> np.ndarray:
        return (np.diff(key_a[order]) != 0) | (np.diff(key_b[order]) != 0)

    def link_causes(reports: pa.Table) -> pa.Table:
        run = encode_keys(reports, "trip_id", "line")
        platform = encode_keys(reports, "stop_id", "route_id")
        sequence, time, delay = (
            reports[c].to_numpy()
            for c in ("stop_sequence", _TIMESTAMP_COLUMN, DELAY_COLUMN)
        )
        is_late = delay > late_sec
        cause = np.full(len(reports), -1)
        deduped = np.lexsort((platform, delay, time, sequence, run))
        deduped = deduped[np.r_[flag_key_changes(deduped, run, sequence), True]]

        # The sort is stable, so ties remain ordered by run and sequence.
        order = deduped[np.lexsort((delay[deduped], time[deduped], platform[deduped]))]
        is_group_start = np.r_[True, flag_key_changes(order, platform, time)]
        leader = order[
            np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1] - 1
        ]
        within_headway = (platform[leader] == platform[order]) & (
            time[order] - time[leader] <= max_headway_sec
        )
        previous = np.roll(deduped, 1)
        same_run = run[previous] == run[deduped]
        # Apply the run's previous arrival last so it takes precedence over the preceding train.
        for current, candidate, is_eligible in (
            (order, leader, within_headway),
            (deduped, previous, same_run),
        ):
            is_cause = (
                is_eligible & is_late[candidate] & (time[candidate] < time[current])
            )
            cause[current[is_cause]] = candidate[is_cause]

        late_idx = deduped[is_late[deduped]]
        node = np.zeros(len(reports), np.int64)
        node[late_idx] = np.arange(len(late_idx))
        links = [
            run[late_idx],
            node[late_idx],
            pa.array(node[cause[late_idx]], mask=cause[late_idx] < 0),
        ]
        return pa.table(
            reports.take(late_idx).columns + links, reports.column_names + _LINK_COLUMNS
        )

    reports = (
        delays.filter(is_reported_line(settings))
        .dropna(subset=["stop_sequence", "stop_id"])
        .select(*_ORIGIN_COLUMNS, DELAY_COLUMN, "route_id")
    )
    return reports.groupBy(_DAY_DIRECTION_KEY).applyInArrow(
        link_causes, _build_schema_ddl(reports, _LINK_COLUMNS)
    )


def compute_knock_on_delays(
    delays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each root-cause late arrival with totals over itself and all of its descendants.

    A cause always precedes its effect, so arrivals form trees with one root each. Each tree lies
    within one date and direction, where its root is found by pointer jumping. This takes a single
    shuffle of the late arrivals, regardless of chain length.
    """

    def aggregate_by_root(late_arrivals: pa.Table) -> pa.Table:
        late_arrivals = late_arrivals.sort_by("node")
        roots = pc.coalesce(late_arrivals["cause"], late_arrivals["node"]).to_numpy()
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        trees = late_arrivals.append_column("origin", pa.array(roots)).group_by(
            "origin", use_threads=False
        )
        totals = trees.aggregate(
            [
                ([], "count_all"),
                ("run", "count_distinct"),
                (DELAY_COLUMN, "sum"),
                (_TIMESTAMP_COLUMN, "max"),
            ]
        )
        root_rows = late_arrivals.select(_ORIGIN_COLUMNS).take(totals["origin"])
        return pa.table(
            root_rows.columns + totals.drop_columns("origin").columns,
            _ORIGIN_COLUMNS + _TOTAL_COLUMNS,
        )

    late_arrivals = find_late_arrival_causes(delays, settings).drop("route_id")
    schema = _build_schema_ddl(late_arrivals.select(_ORIGIN_COLUMNS), _TOTAL_COLUMNS)
    return late_arrivals.groupBy(_DAY_DIRECTION_KEY).applyInArrow(
        aggregate_by_root, schema
    )
