"""Tests for streaming tables: out-of-order data, arbitrary batching and failure recovery."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from railgauge.operators.feed_state import sightings
from railgauge.plans.sql import load_statement
from railgauge.settings import DateRange, Settings
from railgauge.sources import schemas
from railgauge.sources.feeds import Feeds
from railgauge.sources.tables import PartitionedTable
from railgauge.streaming.alerts import AlertTable, DailyStatus
from railgauge.streaming.closed_stops import ClosedStopArrivals
from railgauge.streaming.events import HourlyDelays, LateArrivalSessions, TripProgress
from railgauge.streaming.incremental import MergedAggregateTable
from railgauge.streaming.keyed import KeyedAggregateTable
from railgauge.streaming.live_tables import LiveTables
from railgauge.streaming.waiting import PendingEventBuffer
from tests.builders import (
    make_alert,
    arrival,
    at,
    day,
    to_epoch,
    event,
    service,
    trip,
    values,
    write_archive,
    write_table,
)
from tests.comparison import assert_matches_sql


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("table", "expected", "owner", "step"),
    [
        ("hourly_delay", "hourly_delay_summary", KeyedAggregateTable, "_hand_on"),
        ("hourly_delay", "hourly_delay_summary", PartitionedTable, "overwrite"),
        ("trip_progress", "trip_progress", MergedAggregateTable, "add"),
    ],
)
def test_batch_retry_after_partial_failure_is_idempotent(
    spark, awkward_feeds, tmp_path, table, expected, owner, step
):
    input_dirs = {"stop_events": str(tmp_path / "stop_events")}
    live = LiveTables(
        Feeds(spark, awkward_feeds), str(tmp_path / "live"), inboxes=input_dirs
    )
    events = pq.read_table(f"{awkward_feeds}/stop_events.parquet")
    (tmp_path / "stop_events").mkdir()

    pq.write_table(events.slice(500), tmp_path / "stop_events/first.parquet")
    live.follow(table).awaitTermination()
    original_method = getattr(owner, step)

    def run_then_fail(*args):
        original_method(*args)
        raise InterruptedError

    pq.write_table(events.slice(0, 500), tmp_path / "stop_events/second.parquet")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, step, run_then_fail)
        live.follow(table).awaitTermination()
    live.follow(table).awaitTermination()

    assert_matches_sql(live.read(table), load_statement(expected), awkward_feeds)


def test_running_query_loads_new_schedule_version(spark, tmp_path):
    def publish(version):
        tables = {
            "trips": (
                schemas.TRIPS_SCHEMA,
                trip(f"t{version}", static_version_key=version),
            ),
            "service_calendar": (
                schemas.SERVICE_CALENDAR_SCHEMA,
                service(day(version), static_version_key=version),
            ),
            "stop_events": (
                schemas.STOP_EVENTS_SCHEMA,
                event(5, day(version), trip_id=f"t{version}"),
            ),
        }
        for name, (schema, row) in tables.items():
            hidden_temp_file = tmp_path / f"{name}.parquet/.{version}"
            write_table(hidden_temp_file, schema, [row])
            hidden_temp_file.rename(tmp_path / f"{name}.parquet/{version}.parquet")

    live = LiveTables(Feeds(spark, str(tmp_path)), str(tmp_path / "live"))
    publish(1)
    query = live.follow("hourly_delay", interval="1 second")
    try:
        query.processAllAvailable()
        publish(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(live.read("hourly_delay"), "service_date") == [day(1), day(2)]


def test_late_event_updates_only_its_hour_and_date_partition(spark, build, tmp_path):
    table = HourlyDelays(spark, str(tmp_path))
    unaffected_arrivals = arrival(3, due=9 * 3600), arrival(7, day(1))
    table.merge(
        build.delays(arrival(0), arrival(0), arrival(10), *unaffected_arrivals), 0
    )
    files_before = list_parquet_files(tmp_path / "table")

    table._hand_on(lambda: build.delays(arrival(1000)), 1)
    resumed_query = table.aggregate()
    resumed_query.awaitTermination()

    assert values(table.read(), "delay_p50_sec", "n") == [(3.0, 1), (5.0, 4), (7.0, 1)]
    [state] = resumed_query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (1, 3)
    [new_file] = list_parquet_files(tmp_path / "table") ^ files_before
    assert f"period={day(0)}" in new_file.parts


def test_partition_file_count_stays_bounded_across_batches(spark, build, tmp_path):
    schema = "day date, n bigint"
    table = MergedAggregateTable(spark, str(tmp_path), schema, col("day"), {"n": F.sum})
    batch = build.tuples(schema, [(day(0), 1)]).coalesce(1)
    for batch_id in [*range(30), 29, 7]:
        table.add(batch, batch_id)
        assert len(list_parquet_files(tmp_path)) <= 2
    assert values(table.read(), "n") == [30]


def test_events_are_buffered_until_schedule_arrives_then_processed_once(
    spark, build, tmp_path
):
    buffer = PendingEventBuffer(spark, str(tmp_path))
    stale_schedule, current_schedule = (
        build.schedule([trip()], [service(day(n))]) for n in (-1, 0)
    )

    def admit_batch(batch_id, schedule):
        batch = build.events(event(stop_sequence=batch_id))
        return values(buffer.admit(batch, batch_id, schedule)[0], "stop_sequence")

    for batch_id in (0, 1, 2):
        admit_batch(batch_id, stale_schedule)
    assert (
        admit_batch(2, current_schedule)
        == admit_batch(2, current_schedule)
        == [0, 1, 2]
    )
    assert admit_batch(3, current_schedule) == [3]


def test_daily_status_resumed_with_extended_range_covers_all_dates(
    spark, build, tmp_path
):
    batches = [build.snapshots(make_alert(start=at(40), end=at(41))), build.snapshots()]
    for batch_id, end_date in enumerate((day(5), day(50))):
        date_range = DateRange(day(0), end_date)
        table = DailyStatus(
            spark, str(tmp_path), date_range, Settings(alert_routes=["Blue"])
        )
        table.merge(batches[batch_id], batch_id)
    assert values(table.read(), "date", "effect") == [
        (day(n), "DETOUR" if n == 40 else None) for n in range(51)
    ]


def test_extended_range_is_backfilled_without_new_input(spark, tmp_path):
    write_archive(
        tmp_path / "alert_snapshots.parquet/0.parquet",
        [make_alert(start=at(40), end=at(41))],
    )
    feeds = Feeds(spark, str(tmp_path))
    settings = Settings(alert_routes=["Blue"])
    for end_offset in (5, 50, 50):
        live = LiveTables(
            feeds, str(tmp_path / "live"), DateRange(day(0), day(end_offset)), settings
        )
        live.follow("daily_status").awaitTermination()
        assert values(live.read("daily_status"), "date", "effect") == [
            (day(n), "DETOUR" if n == 40 else None) for n in range(end_offset + 1)
        ]


def test_old_and_current_closures_do_not_rewrite_intervening_partitions(
    spark, tmp_path
):
    def make_closure(offset):
        return make_alert(
            effect="NO_SERVICE", stop_id="a", start=at(offset), end=at(offset + 1)
        )

    live = LiveTables(Feeds(spark, str(tmp_path)), str(tmp_path / "live"))
    events = [event(0, day(offset)) for offset in (0, 30, 60)]
    write_table(
        tmp_path / "stop_events.parquet/all.parquet", schemas.STOP_EVENTS_SCHEMA, events
    )
    middle_partition_files = []
    for batch_id, offsets in enumerate(([30], [0, 30, 60])):
        write_archive(
            tmp_path / f"alert_snapshots.parquet/{batch_id}.parquet",
            map(make_closure, offsets),
        )
        live.follow("closed_stop_arrivals").awaitTermination()
        middle_partition_files.append(
            list_parquet_files(
                tmp_path / f"live/closed_stop_arrivals/table/period={day(30)}"
            )
        )
    assert (
        middle_partition_files[0]
        and middle_partition_files[0] == middle_partition_files[1]
    )
    assert values(live.read("closed_stop_arrivals"), "service_date") == [
        day(0),
        day(30),
        day(60),
    ]


def test_late_event_does_not_regress_trip_progress(spark, build, tmp_path):
    table = TripProgress(spark, str(tmp_path))
    table.merge(build.events(event(0, stop_sequence=70, stop_id="far"), event(0)), 0)
    table.merge(build.events(event(900), event(900, stop_sequence=2)), 1)
    assert values(table.read(), "stops_seen", "reports", "last_stop_id") == [
        (3, 4, "far")
    ]


def test_late_arrival_merges_sessions_across_utc_midnight(spark, build, tmp_path):
    # Epoch days roll over at midnight UTC, which is 19:00 local time on this Saturday.
    saturday, utc_midnight_sec = day(2), 19 * 3600

    def make_late_arrival(offset_sec, trip_id):
        return arrival(
            300, saturday, utc_midnight_sec + offset_sec - 300, trip_id=trip_id
        )

    table = LateArrivalSessions(spark, str(tmp_path))
    table.merge(
        build.delays(make_late_arrival(-1000, "x"), make_late_arrival(800, "y")), 0
    )
    assert values(table.read(), "arrivals") == [1, 1]

    for _ in range(2):
        table.merge(build.delays(make_late_arrival(-100, "x")), 1)
    table.merge(build.delays(make_late_arrival(1701, "z")), 2)

    midnight_epoch = to_epoch(saturday, utc_midnight_sec)
    assert values(
        table.read(), "first_timestamp", "last_timestamp", "arrivals", "n_trips"
    ) == [
        (midnight_epoch - 1000, midnight_epoch + 800, 3, 2),
        (midnight_epoch + 1701, midnight_epoch + 1701, 1, 1),
    ]


def test_older_snapshot_extends_alert_scope_without_overwriting_header(
    spark, build, tmp_path
):
    table = AlertTable(spark, str(tmp_path))
    newer = build.snapshots(make_alert(header="new", stamp=at(0), stop_id="a"))
    older = build.snapshots(
        *(make_alert(header="old", end=at(3), stop_id=stop) for stop in "ab")
    )
    for batch_id, batch in enumerate([newer, older, older]):
        table.merge(batch, batch_id)
    assert values(table.read(), "header", "end", "n_stops") == [("new", at(3), 2)]


def test_invalidated_status_falls_back_to_next_alert_or_is_cleared(
    spark, build, tmp_path
):
    date_range = DateRange(day(-15), day(17))
    table = DailyStatus(
        spark, str(tmp_path), date_range, Settings(alert_routes=["Blue"])
    )
    batch_ids = count()

    def merge_and_get_disruptions(*snapshots):
        table.merge(build.snapshots(*snapshots), next(batch_ids))
        status_rows = values(table.read(), "date", "effect")
        assert [date for date, _ in status_rows] == date_range.dates()
        return {date: effect for date, effect in status_rows if effect}

    closure = make_alert(1, effect="NO_SERVICE", start=at(16), end=at(18))
    assert merge_and_get_disruptions() == {}
    assert merge_and_get_disruptions(
        closure, make_alert(2, start=at(16), end=at(17))
    ) == {
        day(16): "NO_SERVICE",
        day(17): "NO_SERVICE",
    }
    assert merge_and_get_disruptions(closure | {"stop_id": "just one"}) == {
        day(16): "DETOUR"
    }


@pytest.mark.parametrize("closure_first", [True, False])
def test_closed_stop_arrivals_are_independent_of_feed_order(
    spark, tmp_path, closure_first
):
    live = LiveTables(Feeds(spark, str(tmp_path)), str(tmp_path / "live"))
    misdated_event = event(0) | {"service_date": day(40), "trip_id": "misfiled"}
    batches = [
        (
            [],
            [make_alert(effect="NO_SERVICE", stop_id="a", start=at(0, 8), end=at(0, 9))]
            * 2,
        ),
        (
            [
                event(-1),
                event(0),
                event(5),
                event(3600),
                event(0, stop_id="b"),
                misdated_event,
            ],
            [],
        ),
    ]
    for batch_id, (events, snapshots) in enumerate(
        batches[:: 1 if closure_first else -1]
    ):
        write_table(
            tmp_path / f"stop_events.parquet/{batch_id}.parquet",
            schemas.STOP_EVENTS_SCHEMA,
            events,
        )
        write_archive(
            tmp_path / f"alert_snapshots.parquet/{batch_id}.parquet", snapshots
        )
        live.follow("closed_stop_arrivals").awaitTermination()

    closure_start = to_epoch(day(0), 8 * 3600)
    assert values(live.read("closed_stop_arrivals")) == [
        (day(0), "Blue", "a", 1, closure_start, closure_start + 5),
        (day(40), "Blue", "a", 1, closure_start, closure_start),
    ]


def test_sightings_are_written_idempotently_without_checkpointing(
    spark, build, tmp_path, monkeypatch
):
    monkeypatch.delattr("railgauge.streaming.incremental.checkpoint")
    table = ClosedStopArrivals(spark, str(tmp_path)).sightings
    for batch_id, trip_id in ((0, "x"), (1, "y"), (1, "y")):
        table.add(sightings(build.events(event(trip_id=trip_id))), batch_id)
    assert values(table.read(), "trip_id") == ["x", "y"]
