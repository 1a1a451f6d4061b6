"""Service-reliability analytics for rail networks, on Apache Spark.

Uses observed arrivals, published schedules and archived service alerts to compute delay
percentiles, realistic trip times and daily line status, and builds reports from them.
"""

from railgauge.settings import DEFAULTS, DateRange, Settings

__all__ = ["DEFAULTS", "DateRange", "Settings"]
