"""Queries on the topology of the scheduled network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import network
from railgauge.sources.feeds import Feeds


def daily_network_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components into which closures split the scheduled network each day."""
    return network.find_daily_network_components(Feeds(spark, folder).schedule)


def shortest_ride_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest ride time from the busiest stop to every stop, per schedule version."""
    stop_times = Feeds(spark, folder).stop_times
    return network.compute_shortest_ride_times(
        stop_times, network.find_busiest_stop(stop_times)
    )


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the earliest arrival per stop and date when leaving the busiest stop at 08:00."""
    schedule = Feeds(spark, folder).schedule
    return network.compute_earliest_arrivals(
        schedule, network.find_busiest_stop(schedule.stop_times)
    )
