"""Routes and lines. A line is a route's branch if it has one, otherwise the route."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from railgauge.settings import Settings


def line_id() -> Column:
    """Return the line id of a trip or stop event."""
    return coalesce("branch_route_id", "route_id")


def lacks_branch(settings: Settings) -> Column:
    """Return true for placeholder rows (e.g. shuttles) on a branched route with no branch id."""
    on_branched_route = coalesce(
        col("route_id").isin(settings.branched_routes), lit(False)
    )
    return on_branched_route & col("branch_route_id").isNull()


def is_reported_line(settings: Settings) -> Column:
    """Return false if ``line`` is a parent route, since riders can only board its branches."""
    return ~col("line").isin(settings.branched_routes)


def alert_route(line: Column, settings: Settings) -> Column:
    """Return the route whose alerts apply to a line."""
    parent_routes = [
        when(line == branch, route) for branch, route in settings.branch_routes.items()
    ]
    return coalesce(*parent_routes, line)
