"""Tests for store versioning: crashes, concurrent writers, schedule updates and restatements."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Barrier

import pytest
from railgauge.functions.digests import rows_digest
from railgauge.operators.history import diff_delay_series
from railgauge.sources import schemas
from railgauge.sources.versions import VersionLog
from tests.builders import at, day, make_hourly_row, values


def make_source_index(build, *modified_hours):
    entries = [(day(n), at(5, hour), "link") for n, hour in enumerate(modified_hours)]
    return build.tuples(schemas.SOURCE_INDEX_SCHEMA, entries)


def read_median_delays(store):
    return [
        p50
        for _, p50 in values(
            store.delay_summary.read(), "service_date", "delay_p50_sec"
        )
    ]


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    barrier = Barrier(6)

    def try_commit(base_version, writer_id):
        return version_log.append(
            base_version, {"by": writer_id}, lambda _: barrier.wait(60)
        )

    with ThreadPoolExecutor(6) as pool:
        for base_version in range(9):
            assert version_log.latest() == base_version
            committed = list(pool.map(try_commit, [base_version] * 6, range(6)))
            assert committed == [
                writer_id == version_log.note(base_version + 1)["by"]
                for writer_id in range(6)
            ]


def test_digest_ignores_row_order_but_not_duplicates_or_null_positions(build):
    groups = ["a-,-b", "-b,a-", "-a,-b", "a-,-b,-b,-b", "a-,a-,a-,-b"]
    rows = [
        (group_id, *(None if cell == "-" else cell for cell in row))
        for group_id, group in enumerate(groups)
        for row in group.split(",")
    ]
    grouped = build.tuples("number int, x string, y string", rows).groupBy("number")
    digests = [
        digest for _, digest in values(grouped.agg(rows_digest("xy").alias("digest")))
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 4


def test_delay_series_diff_reports_added_removed_and_revised_points(build):
    before = build.hourly(*(make_hourly_row(1, 1, day(n)) for n in range(3)))
    revised = make_hourly_row(1, 1, day(1), delay_p90_sec=2)
    after = build.hourly(make_hourly_row(1), revised, make_hourly_row(1, 1, day(3)))
    assert values(diff_delay_series(before, after), "service_date", "change") == [
        (day(1), "revised"),
        (day(2), "removed"),
        (day(3), "added"),
    ]
