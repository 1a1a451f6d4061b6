from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from railgauge.session import build_session
from tests.awkward_feeds import write_edge_case_feeds
from tests.builders import DataFrameBuilder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    overrides = {
        # Use a zone with its own DST transitions to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # Without its native library, Hadoop spawns a process per file; vfork makes that cheap.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn768m -Djdk.lang.Process.launchMechanism=VFORK"
        ),
    }
    session = build_session(8, overrides)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def build(spark: SparkSession) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture(scope="session")
def sample_feeds() -> str:
    """Return the path to one year of data for a complete synthetic transit network."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_feeds(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables consisting mostly of edge cases and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_feeds(data_dir)
    return str(data_dir)
