"""Tests comparing generic operators with brute-force implementations on random data."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from railgauge.operators.components import with_components
from railgauge.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_null_safe,
)
from railgauge.operators.percentiles import build_histogram, percentile_aggregates
from railgauge.operators.periods import (
    make_periods_disjoint,
    flag_covered,
    group_overlapping_periods,
)
from railgauge.operators.scans import (
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from tests.builders import at, values
from tests.inspection import configured, get_physical_plan

PERIODS_SCHEMA = "key string, `start` timestamp_ntz, `end` timestamp_ntz"


@pytest.fixture(scope="module")
def periods() -> list[tuple[str, int, int]]:
    """Return random (key, start, end) periods in whole hours, lasting 1 to 70 hours."""
    rng = Random(3)
    starts = [(rng.choice("ab"), rng.randrange(900)) for _ in range(80)]
    return [
        (key, start, start + rng.choice([1, 1, 2, 5, 24, 70])) for key, start in starts
    ]


def make_periods_df(build, periods):
    return build.tuples(
        PERIODS_SCHEMA, [(key, at(0, start), at(0, end)) for key, start, end in periods]
    )


def test_percentiles_from_rows_and_histograms_match_numpy(build):
    rng = Random(1)
    groups = {
        size: [rng.randint(-50, 50) for _ in range(size)] for size in range(1, 30)
    }
    df = build.tuples(
        "size int, x long", [(k, x) for k, group in groups.items() for x in group]
    )
    expected = [
        (size, *np.percentile(xs, [50, 90]).round(1)) for size, xs in groups.items()
    ]

    percentiles = {"p50": 50, "p90": 90}
    histogram = build_histogram(df, ["size"], "x")
    assert (
        values(df.groupBy("size").agg(*percentile_aggregates("x", percentiles)))
        == expected
    )
    assert (
        values(
            histogram.groupBy("size").agg(
                *percentile_aggregates("x", percentiles, counted=True)
            )
        )
        == expected
    )


@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_running_aggregates_match_brute_force_for_any_bucket_width(build, bucket_width):
    rng = Random(2)
    rows = [
        (key, position, rng.choice([None, rng.randint(-9, 9)]))
        for key in (None, "a")
        for position in sorted(rng.sample(range(-50, 50), 30))
    ]
    expected = []
    for key, position, x in rows:
        group_rows = [(p, v) for k, p, v in rows if k == key and v is not None]
        preceding = [v for p, v in group_rows if p < position]
        following = [v for p, v in group_rows if p > position]
        aggregates = (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((key, position, x, *aggregates))

    result_df = with_running_aggregates(
        build.tuples("key string, position int, x int", rows),
        ["key"],
        "position",
        floor(col("position") / bucket_width),
        total=sum_before(col("x")),
        high=max_before(col("x")),
        low=min_after(col("x")),
    )
    assert values(result_df) == expected


def test_disjoint_periods_cover_each_hour_once(build, periods):
    disjoint_periods = values(
        make_periods_disjoint(make_periods_df(build, periods), ["key"])
    )
    for key in "ab":
        for hour in range(1000):
            coverage_count = sum(
                k == key and start <= at(0, hour) < end
                for k, start, end in disjoint_periods
            )
            assert coverage_count == any(
                k == key and start <= hour < end for k, start, end in periods
            )


def test_groups_transitively_overlapping_but_not_adjacent_periods(build, periods):
    def find_group_start(key, start):
        earlier_starts = [s for k, s, end in periods if k == key and s < start < end]
        return find_group_start(key, min(earlier_starts)) if earlier_starts else start

    expected = {
        (key, at(0, start), at(0, find_group_start(key, start)))
        for key, start, _ in periods
    }
    assert values(
        group_overlapping_periods(make_periods_df(build, periods), ["key"])
    ) == sorted(expected)


def test_flag_covered_includes_start_and_excludes_end(build, periods):
    base_seconds = int((at(0) - datetime(1970, 1, 1)).total_seconds())
    points = [
        (key, h * 3600 + delta)
        for key in "abc"
        for h in range(1000)
        for delta in (-1, 0)
    ]
    expected = [
        (
            key,
            base_seconds + t,
            any(k == key and s * 3600 <= t < e * 3600 for k, s, e in periods),
        )
        for key, t in points
    ]
    points_df = build.tuples(
        "key string, wall_second long", [row[:2] for row in expected]
    )
    assert (
        values(flag_covered(points_df, make_periods_df(build, periods), ["key"]))
        == expected
    )


@pytest.mark.parametrize("edges_per_chunk", [16, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, build, edges_per_chunk
):
    chain = [f"chain {i}" for i in Random(4).sample(range(200), 200)]
    star = [f"star {i}" for i in range(100)]
    edges = [*pairwise(chain), *((star[0], node) for node in star), ("loner", "loner")]
    nodes_df = build.tuples(
        "node string", [(node,) for node in [*chain, *star, "loner", "absent"]]
    )

    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "8"):
        edges_df = build.tuples("node string, neighbour string", edges)
        node_components = values(with_components(nodes_df, edges_df, edges_per_chunk))

    assert len({component for _, component in node_components}) == 4
    assert all(
        node.split()[0] == component.split()[0] for node, component in node_components
    )


@pytest.mark.parametrize(
    ("setting", "value", "join"),
    [
        (BROADCAST_LIMIT_SETTING, "1600", "BroadcastHashJoin"),
        (BROADCAST_LIMIT_SETTING, "1599", "ShuffledHashJoin"),
        (BROADCAST_LIMIT_SETTING, "10", "SortMergeJoin"),
        ("spark.sql.autoBroadcastJoinThreshold", "-1", "ShuffledHashJoin"),
    ],
)
def test_dataframe_is_broadcast_only_within_threshold(spark, setting, value, join):
    with configured(spark, setting, value):
        right = broadcast_if_small(spark.range(100))
        assert join in get_physical_plan(spark.range(10**9).join(right, "id"))


def test_null_safe_join_matches_null_keys(build):
    left = build.tuples("a int, b int", [(1, None), (1, 2), (None, None)])
    right = build.tuples(
        "a int, b int, found string", [(1, None, "x"), (None, None, "y")]
    )
    joined = join_null_safe(left, right, ["a", "b"], "left")
    assert values(joined) == [(None, None, "y"), (1, None, "x"), (1, 2, None)]
