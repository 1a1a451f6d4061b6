"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from math import ceil, floor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, length, lit

from railgauge.operators import sketches
from railgauge.plans import estimates
from railgauge.plans.sql import load_statement
from tests.builders import SERVICE_DATE
from tests.comparison import run_sql


def assert_within_one_percentile(row, delays, *percentiles):
    sorted_delays = np.sort(delays)
    assert row.n == len(sorted_delays)
    for percentile in percentiles:
        lower_bound = sorted_delays[floor((percentile - 1) / 100 * (row.n - 1))]
        upper_bound = sorted_delays[ceil((percentile + 1) / 100 * (row.n - 1))]
        assert lower_bound <= row[f"delay_p{percentile}_sec"] <= upper_bound


@pytest.fixture(scope="module", params=["sample_feeds", "awkward_feeds"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def delays(folder) -> pd.DataFrame:
    return run_sql(load_statement("event_delays"), folder).to_pandas()


def test_window_percentiles(spark, folder, delays):
    delays = delays[delays.line != "Red"]
    age_days = (delays.service_date.max() - delays.service_date).map(
        lambda delta: delta.days
    )
    rows = estimates.approx_window_percentiles(spark, folder).collect()
    assert len(rows) == sum(
        delays[age_days <= days].line.nunique() for days in (7, 30, 365)
    )
    for row in rows:
        window = delays[(delays.line == row.line) & (age_days <= row.window_days)]
        assert_within_one_percentile(row, window.arrival_delay_sec, 50, 90)


def test_stop_percentiles(spark, folder, delays):
    groups = delays.groupby(["stop_id", "hour"]).arrival_delay_sec
    rows = estimates.approx_stop_percentiles(spark, folder).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        assert_within_one_percentile(
            row, groups.get_group((row.stop_id, row.hour)), 50, 90, 98
        )


def test_distinct_runs(spark, folder):
    exact_rows = run_sql(load_statement("exact_distinct_runs"), folder).to_pylist()
    exact_by_key = {(row["stop_id"], row["month"]): row for row in exact_rows}
    rows = estimates.approx_distinct_runs(spark, folder).collect()
    assert len(rows) == len(exact_by_key)
    for row in rows:
        expected = exact_by_key[row.stop_id, row.month]
        assert row.reports == expected["reports"]
        assert row.runs == pytest.approx(expected["runs"], rel=0.05, abs=2)


def test_daily_sketches_stay_small_and_accurate_at_high_volume(spark):
    delays = spark.range(2_000_000, numPartitions=16).select(
        lit("Blue").alias("line"),
        date_sub(lit(SERVICE_DATE), (col("id") % 4).cast("int")).alias("service_date"),
        (col("id") / 300).cast("long").alias("arrival_delay_sec"),
    )
    daily_sketches = sketches.build_daily_delay_sketches(delays)
    assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 64 * 1024
    [row] = sketches.estimate_window_percentiles(daily_sketches, [7]).collect()
    assert_within_one_percentile(row, np.arange(2_000_000) // 300, 50, 90)
