"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import lit

from railgauge.operators import delays as delay_operators
from railgauge.operators.alerts import alert_occurrences
from railgauge.operators.delays import flag_rostered
from railgauge.operators.runs import build_run_segments
from railgauge.plans import audits, delays, network, runs, schedule, status, steps
from railgauge.plans.inputs import load_roster
from railgauge.plans.sql import load_statement
from railgauge.sources.feeds import Feeds
from tests.builders import make_alert, arrival, values, write_archive
from tests.comparison import assert_matches_sql
from tests.inspection import configured, get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_event_delays_avoid_shuffle_and_hourly_summary_shuffles_once(
    spark, sample_feeds
):
    assert (
        count_shuffles(get_physical_plan(delays.event_delays(spark, sample_feeds))) == 0
    )
    plan = get_physical_plan(delays.hourly_delay_summary(spark, sample_feeds))
    assert count_shuffles(plan) == 1
    assert plan.count("partial_percentile") == 1
    assert "stop_id" not in plan


def test_non_broadcast_roster_join_splits_skewed_partition(spark, sample_feeds):
    feeds = Feeds(spark, sample_feeds)
    skewed_events = feeds.stop_events.withColumns(
        {"trip_id": lit("hot"), "service_date": lit(date(2026, 8, 18))}
    )
    events = feeds.stop_events.union(skewed_events)
    expected_count = (
        flag_rostered(events, load_roster(spark, sample_feeds))
        .filter("rostered")
        .count()
    )

    with (
        configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        configured(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
        ),
        configured(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"),
        configured(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        flagged_df = flag_rostered(events, load_roster(spark, sample_feeds))
        assert sum(flagged_df.toArrow()["rostered"].to_pylist()) == expected_count
        assert "skew=true" in get_physical_plan(flagged_df)


def test_non_broadcast_join_filters_null_trip_ids_before_shuffle(spark, sample_feeds):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(delays.event_delays(spark, sample_feeds))
    assert re.findall(r"(?:ShuffledHash|SortMerge)Join (\w+)", plan) == ["LeftSemi"]
    assert re.search(r"PushedFilters.*IsNotNull\(trip_id\)", plan)


def test_daily_delay_trend_builds_one_date_filtered_roster(
    spark, sample_feeds, monkeypatch
):
    date_counts = []
    original_packed_roster = delay_operators.packed_roster

    def spy_packed_roster(trips, calendar, settings):
        date_counts.append(len(set(values(calendar, "service_date"))))
        assert re.search(
            r"PushedFilters.*In\(service_date", get_physical_plan(calendar)
        )
        return original_packed_roster(trips, calendar, settings)

    monkeypatch.setattr(delay_operators, "packed_roster", spy_packed_roster)
    delays.daily_delay_trend(spark, sample_feeds)
    assert len(date_counts) == 1 and date_counts[0] <= 2 * 31


@pytest.mark.parametrize(
    "query", [network.earliest_arrivals, network.shortest_ride_times]
)
def test_graph_searches_match_sql_with_auto_broadcast_disabled(
    spark, awkward_feeds, query
):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_sql(
            query(spark, awkward_feeds), load_statement(query.__name__), awkward_feeds
        )


def test_overview_window_filter_is_pushed_down_to_event_scan(spark, sample_feeds):
    plan = get_physical_plan(steps.trailing_window(spark, sample_feeds))
    assert re.search(r"PushedFilters.*GreaterThanOrEqual\(service_date", plan)


@pytest.mark.parametrize("separator", ["_", "."])
def test_alert_filters_are_pushed_down_to_scan(spark, tmp_path, separator):
    write_archive(tmp_path / "alert_snapshots.parquet", [make_alert()], separator)
    snapshots = Feeds(spark, str(tmp_path)).alert_snapshots
    [pushed_filters] = re.findall(
        "PushedFilters.*", get_physical_plan(alert_occurrences(snapshots))
    )
    assert "In(" in pushed_filters and "GreaterThanOrEqual(" in pushed_filters


def test_active_version_filter_is_pushed_down_to_scan(spark, sample_feeds):
    daily_schedule = Feeds(spark, sample_feeds).schedule.on([date(2026, 8, 18)])
    [pushed_filters] = re.findall(
        "PushedFilters.*", get_physical_plan(daily_schedule.stop_times)
    )
    assert re.search(r"(EqualTo|In)\(static_version_key", pushed_filters)


@pytest.mark.parametrize(
    "query",
    [
        audits.service_delivery_rate,
        audits.unrostered_event_matching,
        runs.headway_regularity,
        runs.segment_slow_zones,
        schedule.dated_timetable,
        status.daily_status,
        status.status_known_in_advance,
    ],
)
def test_plans_avoid_nested_loop_joins_single_partition_shuffles_and_python_udfs(
    spark, sample_feeds, query
):
    plan = get_physical_plan(query(spark, sample_feeds))
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition, ENSURE|EvalPython", plan
    )


def test_headway_plan_buffers_arrivals_once_between_shuffles(spark, sample_feeds):
    plan = get_physical_plan(runs.headway_regularity(spark, sample_feeds))
    plan_nodes = re.findall(
        r"^\(\d+\) (HashAggregate|Exchange|Sort|Window)\b", plan, re.MULTILINE
    )
    assert plan_nodes == [
        *("HashAggregate", "Exchange", "HashAggregate"),
        *("Exchange", "Sort", "Window"),
        *("HashAggregate", "Exchange", "HashAggregate"),
    ]


def test_run_segments_use_one_shuffle_and_one_sort(build):
    rows = [
        arrival(delay, stop_sequence=stop) for stop, delay in ((1, 5), (1, 9), (2, 30))
    ]
    segments = build_run_segments(build.delays(*rows))
    plan = get_physical_plan(segments)
    assert (
        count_shuffles(plan),
        len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)),
    ) == (1, 1)
    assert values(segments, "gain_sec") == [21]
