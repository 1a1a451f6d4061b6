"""Tests for staging feeds by date and trip to reduce the cost of large ingests."""

from __future__ import annotations

import re
import shutil

import pytest
from railgauge.jobs.feed_upkeep import stage_feeds
from railgauge.operators.delays import event_delays
from railgauge.operators.schedule import packed_roster, get_service_calls
from railgauge.sources import schemas
from railgauge.sources.feeds import Feeds
from tests.builders import (
    make_stop_times,
    day,
    event,
    service,
    trip,
    values,
    write_table,
)
from tests.inspection import configured, get_physical_plan

DAYS, TRIPS = range(6), "abcdefgh"


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    events = [event(n, day(n), trip_id=trip_id) for trip_id in TRIPS for n in DAYS]
    tables = {
        "stop_events": (schemas.STOP_EVENTS_SCHEMA, events),
        "trips": (schemas.TRIPS_SCHEMA, map(trip, TRIPS[1:])),
        "stop_times": (
            schemas.STOP_TIMES_SCHEMA,
            [
                stop_time
                for trip_id in TRIPS
                for stop_time in make_stop_times(trip_id, a=0)
            ],
        ),
        "service_calendar": (
            schemas.SERVICE_CALENDAR_SCHEMA,
            [service(day(n)) for n in DAYS],
        ),
    }
    for name, (schema, rows) in tables.items():
        write_table(folder / f"{name}.parquet", schema, rows)
    return Feeds(spark, str(folder))


@pytest.fixture(scope="module")
def staged(plain, tmp_path_factory):
    return stage_feeds(plain, str(tmp_path_factory.mktemp("staged")), buckets=4)


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def rostered(feeds):
    return event_delays(feeds.stop_events, packed_roster(feeds.trips, feeds.calendar))


@pytest.mark.parametrize(
    "join", [rostered, lambda feeds: get_service_calls(feeds.schedule)]
)
def test_bucketed_side_is_not_shuffled_when_broadcast_is_disabled(
    spark, plain, staged, join
):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_dfs = [join(feeds) for feeds in (plain, staged)]
        plans = [get_physical_plan(df) for df in joined_dfs]
        assert [
            len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) for plan in plans
        ] == [2, 1]
        assert "Bucketed: true" in plans[1]
        assert values(joined_dfs[1]) == values(joined_dfs[0])


def test_reads_source_table_when_staged_copy_is_stale(spark, plain, tmp_path):
    feeds = Feeds(spark, str(shutil.copytree(plain.folder, tmp_path / "feeds")))
    staged = stage_feeds(feeds, str(tmp_path / "staged"))
    assert staged.event_source.by_date
    write_table(
        tmp_path / "feeds/stop_events.parquet", schemas.STOP_EVENTS_SCHEMA, [event()]
    )
    source = staged.event_source
    assert not source.by_date and source.events.count() == 1
