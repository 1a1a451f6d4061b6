"""Tests for directories with mixed file schemas and the catalogue that caches file metadata."""

from __future__ import annotations

import os
from itertools import permutations

import pandas as pd
import pytest

from railgauge.errors import UnreadableFileError
from railgauge.sources import catalogue, schemas
from railgauge.sources.feeds import Feeds
from railgauge.sources.files import FileSystemClient
from railgauge.sources.footers import to_arrow_table
from tests.builders import (
    make_stop_times,
    day,
    event,
    service,
    trip,
    values,
    write_table,
)

# Per table: the schema, a row with a null (whose type pandas cannot infer), and a row without.
TABLES = {
    "stop_events": (
        schemas.STOP_EVENTS_SCHEMA,
        event(),
        event(route_id="Red", branch_route_id="Red-A"),
    ),
    "trips": (
        schemas.TRIPS_SCHEMA,
        trip(branch_route_id=None),
        trip(branch_route_id="Red-A"),
    ),
    "stop_times": (schemas.STOP_TIMES_SCHEMA, *make_stop_times(a=None, b=60)),
}


def write_ints_as_doubles(path, rows):
    pdf = pd.DataFrame(rows)
    pdf.astype(dict.fromkeys(pdf.select_dtypes("integer"), float)).to_parquet(path)


@pytest.fixture
def inspected(monkeypatch):
    """Record the names of files sent to executors for footer inspection."""
    file_names = []
    original_inspect_files = catalogue.inspect_files

    def inspect_files_spy(files_df):
        file_names.extend(path.rpartition("/")[2] for path in values(files_df, "path"))
        return original_inspect_files(files_df)

    monkeypatch.setattr(catalogue, "inspect_files", inspect_files_spy)
    return file_names


@pytest.mark.parametrize("name", TABLES)
def test_mixed_schemas_return_same_rows_in_any_file_order(spark, build, tmp_path, name):
    schema, row_with_null, complete_row = TABLES[name]
    expected = values(
        build.frame(schema, [row_with_null, complete_row, row_with_null, complete_row])
    )
    for order in permutations("abc"):
        feeds_dir = tmp_path / "".join(order)
        typed_path, untyped_path, doubles_path = (
            feeds_dir / f"{name}.parquet/{stem}.parquet" for stem in order
        )
        write_table(typed_path, schema, [complete_row])
        pd.DataFrame([row_with_null]).to_parquet(untyped_path)
        write_ints_as_doubles(doubles_path, [row_with_null, complete_row])
        assert values(Feeds(spark, str(feeds_dir)).table(name, schema)) == expected


def test_executors_read_each_footer_in_large_directory_once(
    spark, tmp_path, inspected, monkeypatch
):
    table_dir = tmp_path / "stop_events.parquet"
    n_files = catalogue.FEW_FILES + 1
    for i in range(n_files):
        path = table_dir / f"[{i % 2}] a%20/{i} b%20.parquet"
        write_table(
            path,
            schemas.STOP_EVENTS_SCHEMA,
            [event(stop_sequence=i, branch_route_id="A")],
        )
    monkeypatch.delattr(FileSystemClient, "inspect")
    feeds = Feeds(spark, str(tmp_path), catalogues=str(tmp_path / "catalogues"))
    expected = [(i, "A") for i in range(n_files)]
    assert values(feeds.stop_events, "stop_sequence", "branch_route_id") == expected
    assert len(inspected) == n_files

    write_ints_as_doubles(table_dir / "0.parquet", [event(stop_sequence=99)])
    for _ in range(2):
        actual = values(feeds.stop_events, "stop_sequence", "branch_route_id")
        assert actual == [*expected, (99, None)]
        assert inspected[n_files:] == ["0.parquet"]


@pytest.mark.parametrize(("n_files", "most_tasks"), [(0, 1), (40, 1), (600, 2)])
def test_footer_inspection_limits_partitions_by_file_count(
    spark, tmp_path, n_files, most_tasks
):
    write_table(tmp_path / "trips.parquet", schemas.TRIPS_SCHEMA, [trip()])
    [file] = FileSystemClient(spark).data_files(str(tmp_path))
    file_listing = to_arrow_table([file._replace(path=str(i)) for i in range(n_files)])
    metadata_df = catalogue.inspect_files(spark.createDataFrame(file_listing))
    assert values(metadata_df, "rows") == [1] * n_files
    assert metadata_df.rdd.getNumPartitions() <= most_tasks


def test_inspection_falls_back_to_hadoop_when_executors_cannot_open_file(
    spark, tmp_path
):
    write_table(tmp_path / "trips.parquet", schemas.TRIPS_SCHEMA, [trip()])
    [file] = FileSystemClient(spark).data_files(str(tmp_path))
    files_df = spark.createDataFrame(
        to_arrow_table([file._replace(uri="elsewhere://x/trips.parquet")])
    )
    assert values(catalogue.inspect_files(files_df), "rows", "fault") == [(1, None)]


@pytest.mark.parametrize("sound_files", [1, catalogue.FEW_FILES])
def test_invalid_file_raises_instead_of_dropping_rows(spark, tmp_path, sound_files):
    table_dir = tmp_path / "trips.parquet"
    feeds = Feeds(spark, str(tmp_path))
    for i in range(sound_files):
        write_table(table_dir / f"{i}.parquet", schemas.TRIPS_SCHEMA, [trip()])
    pd.DataFrame([trip()]).to_parquet(table_dir / "bad.parquet")
    with pytest.raises(UnreadableFileError, match="bad.parquet lacks branch_route_id"):
        feeds.table("trips", schemas.TRIPS_SCHEMA)
    # Deliberately corrupted for this test.
    (table_dir / "bad.parquet").write_text("not Parquet")
    with pytest.raises(UnreadableFileError, match="bad.parquet is not a whole"):
        feeds.table("trips", schemas.TRIPS_SCHEMA)


def test_service_date_is_inferred_from_partition_directory(spark, tmp_path):
    partition_dirs = [
        tmp_path / f"stop_events.parquet/service_date={day(n)}" for n in (0, 1)
    ]
    for partition_dir in partition_dirs:
        write_table(
            partition_dir / "0.parquet", schemas.UNDATED_STOP_EVENTS_SCHEMA, [event()]
        )
    pd.DataFrame([event()]).drop(columns="service_date").to_parquet(
        partition_dirs[1] / "1.parquet"
    )
    source = Feeds(spark, str(tmp_path)).event_source
    assert source.by_date and values(source.events, "service_date") == [
        day(0),
        day(1),
        day(1),
    ]


@pytest.mark.parametrize("few_files", [catalogue.FEW_FILES, 0])
@pytest.mark.parametrize(
    "places",
    [
        ("service_date={}", ".", "older"),
        ("service_date={}", "service_date={}/part=1", "older/service_date={}"),
    ],
)
def test_reads_files_inside_and_outside_date_partitions(
    spark, tmp_path, monkeypatch, places, few_files
):
    monkeypatch.setattr(catalogue, "FEW_FILES", few_files)
    for i, dir_template in enumerate(places):
        path = (
            tmp_path / "stop_events.parquet" / dir_template.format(day(i)) / "0.parquet"
        )
        write_table(path, schemas.STOP_EVENTS_SCHEMA, [event(0, day(i))])
    events = Feeds(spark, str(tmp_path)).stop_events
    assert values(events, "service_date") == [day(0), day(1), day(2)]


def test_numeric_ids_and_dates_are_cast_to_schema_types(spark, tmp_path):
    feeds = Feeds(spark, str(tmp_path))
    date_int = int(f"{day(0):%Y%m%d}")
    events = pd.DataFrame([event()] * 3).assign(
        service_date=date_int, trip_id=[67123456, None, 1.5], stop_timestamp=2**31 + 5
    )
    events.astype({"stop_timestamp": "uint32"}).to_parquet(feeds.path("stop_events"))
    assert values(feeds.stop_events, "trip_id", "service_date", "stop_timestamp") == [
        (trip_id, day(0), 2**31 + 5) for trip_id in (None, "1.5", "67123456")
    ]
    pd.DataFrame([service()]).assign(service_date=day(0)).to_parquet(
        feeds.path("service_calendar")
    )
    assert values(feeds.calendar, "service_date") == [date_int]


def test_audit_reports_change_status_of_every_file(spark, tmp_path, inspected):
    table_dir = tmp_path / "stop_times.parquet"
    feeds = Feeds(spark, str(tmp_path))
    for name in ("gone", "same", "touched"):
        write_table(
            table_dir / name, schemas.STOP_TIMES_SCHEMA, make_stop_times(a=1, b=None)
        )
    feeds.catalogue("stop_times").refresh()
    original_fingerprint = feeds.schedule_stamps["stop_times"]

    (table_dir / "gone").unlink()
    os.utime(table_dir / "touched", (0, 0))
    write_ints_as_doubles(table_dir / "new", make_stop_times(a=None))
    pd.DataFrame().to_parquet(table_dir / "bare")
    audit = feeds.catalogue("stop_times").audit(schemas.STOP_TIMES_SCHEMA)
    actual = values(audit, "path", "change", "drifted_column", "n_rows", "n_nulls")
    assert [row[1:] for row in actual] == [
        ("added", None, 0, 0),
        ("removed", None, None, None),
        ("added", "static_version_key, stop_sequence, arrival_time", 1, 1),
        ("unchanged", None, 2, 1),
        ("rewritten", None, 2, 1),
    ]
    assert inspected[3:] == ["bare", "new", "touched"]
    assert feeds.schedule_stamps["stop_times"] != original_fingerprint
    refresh_changes = values(feeds.catalogue("stop_times").refresh(), "change")
    assert refresh_changes == ["removed", *["unchanged"] * 4]
