"""Tests that intermediate results and stored tables use storage accessible to all executors."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from railgauge.errors import NoSharedFolderError
from railgauge.scratch import new_scratch_path, get_shared_folder, stage
from railgauge.sources import schemas
from railgauge.sources.store import Store
from tests.builders import day, make_hourly_row, values


def make_mock_session(master: str, shared_folder: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = shared_folder
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_shared_folder():
    session = make_mock_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(session, "edges").startswith("hdfs:///shared/edges-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(NoSharedFolderError):
        get_shared_folder(make_mock_session("yarn", None))
    assert get_shared_folder(make_mock_session("local[2]", None))


def test_staged_tables_are_written_to_shared_folder(spark):
    staged = stage(spark.range(3), "numbers")
    assert values(staged) == [0, 1, 2]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in staged.inputFiles()
    )


def test_store_supports_non_local_file_system(spark, build, tmp_path):
    # Use a ViewFs mount table: it is the only non-local file system that needs no server.
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.elsewhere.link./data", tmp_path.as_uri())
    store = Store(spark, "viewfs://elsewhere/data/store")

    for status in ("ok", "empty"):
        store.write_manifest(
            build.tuples(schemas.MANIFEST_SCHEMA, [(day(0), None, status)])
        )
    store.delay_summary.overwrite(
        build.hourly(make_hourly_row(1), make_hourly_row(2, 1, day(1)))
    )
    store.delay_summary.replace(build.hourly(make_hourly_row(3)), [day(0), day(1)])

    assert values(store.read_manifest(), "status") == ["empty"]
    assert values(store.delay_summary.read(), "delay_p50_sec") == [3]


def test_replace_clears_target_dates_without_new_rows_and_preserves_others(
    spark, build, tmp_path
):
    table = Store(spark, str(tmp_path)).delay_summary
    table.overwrite(build.hourly(*[make_hourly_row(n, 1, day(n)) for n in range(20)]))
    table.replace(build.hourly(make_hourly_row(99)), [day(n) for n in range(19)])
    assert values(table.read(), "service_date", "delay_p50_sec") == [
        (day(0), 99),
        (day(19), 19),
    ]
