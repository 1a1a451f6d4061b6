"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from railgauge.plans import (
    alerts,
    audits,
    charts,
    delays,
    estimates,
    impact,
    ingest,
    learned,
    live,
    network,
    reports,
    runs,
    schedule,
    status,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    ingest,
    reports,
    schedule,
    delays,
    alerts,
    status,
    charts,
    audits,
    runs,
    impact,
    network,
    estimates,
    learned,
    live,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
