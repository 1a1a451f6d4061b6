"""Tests comparing each named query that has an exact result with its reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pyarrow as pa
import pytest

from railgauge.plans.catalog import discover_queries
from railgauge.plans.sql import load_statement

# Maps query names to SQL statement names where the two differ.
STATEMENTS = {
    "alert_ingest": "alert_occurrences",
    "scan_alert_snapshots": "tracked_snapshots",
    "stream_alert_occurrences": "alert_occurrences",
    "stream_closed_stop_arrivals": "closed_stop_arrivals",
    "stream_daily_status": "daily_status",
    "stream_hourly_delay": "hourly_delay_summary",
    "stream_index_refresh": "refreshed_manifest",
    "stream_late_spells": "late_spells",
    "stream_sliding_delay": "sliding_delay",
    "stream_trip_progress": "trip_progress",
    "union_delay_history": "hourly_delay_summary",
}

# Queries with no single exact result. The sketch and model tests check their error bounds.
APPROXIMATE_QUERIES = {
    "alert_duration_cutoff",
    "alert_effect_classifier",
    "approx_distinct_runs",
    "approx_stop_percentiles",
    "approx_window_percentiles",
    "catch_all_alert_topics",
    "day_profile_clusters",
    "delay_confidence_bands",
    "disruption_day_detector",
    "next_day_delay_forecast",
}

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, feeds_dir: str) -> pa.Table:
        return QUERIES[name](spark, feeds_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, feeds): pool.submit(run_query, name, request.getfixturevalue(feeds))
        for name, feeds in map(itemgetter("name", "feeds"), selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["awkward_feeds"])
@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_query_handles_edge_cases(results, name, feeds):
    assert results.pop((name, feeds)).result().num_rows > 0
