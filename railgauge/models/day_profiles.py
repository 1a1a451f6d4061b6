"""Cluster each line's service days by their morning, midday and evening delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from railgauge.functions.arithmetic import nearest_div, to_tenths
from railgauge.functions.lines import is_reported_line
from railgauge.models.training import SEED, repartition_deterministically
from railgauge.operators.history import weight_percentiles
from railgauge.settings import DEFAULTS, Settings

_PROFILE_COLUMNS = ["morning_sec", "midday_sec", "evening_sec"]
_MORNING_HOURS = (4, 9)
_MIDDAY_HOURS = (10, 15)

Centroid = tuple[float, ...]


def day_profiles(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the weighted mean of hourly median delays for three periods of each line-day.

    A period with no data falls back to the full-day value.
    """

    def average_delay(in_period: Column) -> Column:
        weighted_sum, n = (
            F.sum(when(in_period, col(name))) for name in ("p50_weight", "n")
        )
        return nearest_div(weighted_sum, n) / 10

    morning = col("hour").between(*_MORNING_HOURS)
    midday = col("hour").between(*_MIDDAY_HOURS)
    periods = zip(_PROFILE_COLUMNS, (morning, midday, ~morning & ~midday), strict=True)
    return (
        weight_percentiles(hourly.filter(is_reported_line(settings)))
        .groupBy("line", "service_date")
        .agg(
            *[
                coalesce(average_delay(in_period), average_delay(lit(True))).alias(name)
                for name, in_period in periods
            ]
        )
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the squared ``distance`` to the nearest centroid and its index as ``cluster``."""

    def squared_distance(centroid: Centroid) -> Column:
        return sum(
            F.pow(col(name) - coord, 2)
            for name, coord in zip(_PROFILE_COLUMNS, centroid, strict=True)
        )

    return array_min(
        array(
            *[
                struct(
                    squared_distance(centroid).alias("distance"),
                    lit(index).alias("cluster"),
                )
                for index, centroid in enumerate(centroids)
            ]
        )
    )


def _refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Run Lloyd's algorithm to convergence and return centroids by ascending coordinate sum.

    This takes one pass after a converged fit. It is needed because k-means may leave a cluster
    empty, in which case the row farthest from its nearest centroid seeds a new one.
    """
    while True:
        clusters = (
            profiles.select(
                *_PROFILE_COLUMNS, inline(array(_nearest_centroid(centroids)))
            )
            .groupBy("cluster")
            .agg(
                array(
                    *[avg(to_tenths(col(name))) / 10 for name in _PROFILE_COLUMNS]
                ).alias("mean"),
                F.max(
                    struct("distance", array(*_PROFILE_COLUMNS).alias("profile"))
                ).alias("outlier"),
            )
            .collect()
        )
        new_centroids = {tuple(cluster.mean) for cluster in clusters}
        farthest_point = max(cluster.outlier for cluster in clusters)
        if len(new_centroids) < k and farthest_point.distance > 0:
            new_centroids.add(tuple(farthest_point.profile))
        sorted_centroids = sorted(
            new_centroids, key=lambda centroid: (sum(centroid), centroid)
        )
        if sorted_centroids == centroids:
            return centroids
        centroids = sorted_centroids


def cluster_days(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Cluster ``day_profiles`` with k-means, numbering clusters from least to most delayed."""
    profiles, row_count = repartition_deterministically(
        profiles, "line", "service_date"
    )
    if not row_count:
        return profiles.withColumn("cluster", lit(0))
    centroids = [
        tuple(row) for row in profiles.select(_PROFILE_COLUMNS).distinct().take(k + 1)
    ]
    if len(centroids) > k:
        points = profiles.select(
            array_to_vector(array(*_PROFILE_COLUMNS)).alias("features")
        )
        model = KMeans(k=k, seed=SEED, maxIter=200, tol=1e-9).fit(points)
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    return profiles.withColumn(
        "cluster",
        _nearest_centroid(_refine_centroids(profiles, centroids, k))["cluster"],
    )
