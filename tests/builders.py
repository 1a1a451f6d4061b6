"""Test data builders. Rows use default values, so tests override only the relevant fields.

All routes, stops and alert texts in the tests are synthetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railgauge.operators.history import DelayHistory
from railgauge.operators.schedule import Schedule
from railgauge.sources import schemas

SERVICE_DATE = date(2026, 1, 15)
EIGHT_AM_SECONDS = 8 * 3600
SNAPSHOTS_SCHEMA = ", ".join(
    f"`{name}` {dtype}" for _, dtype, name in schemas.ALERT_ARCHIVE_COLUMNS
)
DELAYS_SCHEMA = """
    service_date date, trip_id string, line string, route_id string, direction_id boolean,
    stop_sequence int, stop_id string, stop_timestamp bigint, hour int, arrival_delay_sec bigint
"""

Rows = Iterable[Mapping[str, object]]


def day(offset: int) -> date:
    return SERVICE_DATE + timedelta(offset)


def at(day_offset: int, hours: float = 0) -> datetime:
    """Return the naive datetime ``hours`` after midnight on ``day(day_offset)``."""
    return datetime.combine(day(day_offset), time()) + timedelta(hours=hours)


def to_epoch(service_date: date, seconds: int) -> int:
    local_time = datetime.combine(service_date, time()) + timedelta(seconds=seconds)
    return int(local_time.replace(tzinfo=ZoneInfo("America/New_York")).timestamp())


def event(
    delay: int = 0,
    service_date: date = SERVICE_DATE,
    due: int = EIGHT_AM_SECONDS,
    **changes: object,
) -> dict:
    return {
        "service_date": service_date,
        "trip_id": "t1",
        "route_id": "Blue",
        "branch_route_id": None,
        "direction_id": False,
        "stop_sequence": 1,
        "stop_id": "a",
        "stop_timestamp": to_epoch(service_date, due) + delay,
        "scheduled_arrival_time": due,
    } | changes


def arrival(
    delay: int = 0,
    service_date: date = SERVICE_DATE,
    due: int = EIGHT_AM_SECONDS,
    **changes: object,
) -> dict:
    """Build a stop event row with the derived delay fields."""
    derived_fields = {
        "line": "Blue",
        "hour": due // 3600 % 24,
        "arrival_delay_sec": delay,
    }
    return event(delay, service_date, due) | derived_fields | changes


def trip(trip_id: str = "t1", **changes: object) -> dict:
    return {
        "trip_id": trip_id,
        "route_id": "Blue",
        "direction_id": False,
        "service_id": "weekday",
        "static_version_key": 1,
    } | changes


def service(service_date: date = SERVICE_DATE, **changes: object) -> dict:
    return {
        "service_date": int(service_date.strftime("%Y%m%d")),
        "route_id": "Blue",
        "service_id": "weekday",
        "static_version_key": 1,
    } | changes


def make_stop_times(
    trip_id: str = "t1", version: int = 1, **arrival_times: int | None
) -> list[dict]:
    """Build a trip's stop time rows from keyword arguments mapping stop ID to arrival time."""
    return [
        {
            "trip_id": trip_id,
            "static_version_key": version,
            "stop_sequence": sequence,
            "stop_id": stop_id,
            "arrival_time": seconds,
        }
        for sequence, (stop_id, seconds) in enumerate(arrival_times.items(), start=1)
    ]


def make_alert(alert_id: int = 1, **changes: object) -> dict:
    """Build an eligible alert snapshot or occurrence that spans exactly ``SERVICE_DATE``."""
    return {
        "id": alert_id,
        "route_id": "Blue",
        "effect": "DETOUR",
        "header": "Coaches replace trains",
        "start": at(0),
        "end": at(1),
        "n_stops": 0,
        "stamp": at(-5),
    } | changes


def make_hourly_row(
    p50: float, n: int = 1, service_date: date = SERVICE_DATE, **changes: object
) -> dict:
    return {
        "service_date": service_date,
        "line": "Blue",
        "route_id": "Blue",
        "direction_id": False,
        "hour": 8,
        "delay_p50_sec": p50,
        "delay_p90_sec": p50,
        "n": n,
    } | changes


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def write_table(path: Path, schema: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_archive(path: Path, snapshots: Rows, separator: str = "_") -> None:
    """Write snapshots to Parquet using the alert archive's source column names."""
    names = {
        alias: name.replace(".", separator)
        for name, _, alias in schemas.ALERT_ARCHIVE_COLUMNS
    }
    renamed = [
        {name: row.get(alias) for alias, name in names.items()} for row in snapshots
    ]
    schema = ", ".join(
        f"`{names[alias]}` {dtype}" for _, dtype, alias in schemas.ALERT_ARCHIVE_COLUMNS
    )
    write_table(path, schema, renamed)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples, or as scalars for a single column."""
    table = df.select(*columns or "*").toArrow().to_pydict()
    rows = sorted(
        zip(*table.values(), strict=True),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(table) == 1 else rows


@dataclass(frozen=True)
class DataFrameBuilder:
    """Builds test DataFrames from rows."""

    spark: SparkSession

    def frame(self, schema: str, rows: Rows) -> DataFrame:
        return self.spark.createDataFrame(
            make_arrow_table(schema, rows), StructType.fromDDL(schema)
        )

    def tuples(self, schema: str, rows: Iterable[tuple]) -> DataFrame:
        names = StructType.fromDDL(schema).names
        return self.frame(schema, [dict(zip(names, row, strict=True)) for row in rows])

    def events(self, *rows: dict) -> DataFrame:
        return self.frame(schemas.STOP_EVENTS_SCHEMA, rows)

    def delays(self, *rows: dict) -> DataFrame:
        return self.frame(DELAYS_SCHEMA, rows)

    def snapshots(self, *rows: dict) -> DataFrame:
        return self.frame(SNAPSHOTS_SCHEMA, rows)

    def alerts(self, *rows: dict) -> DataFrame:
        return self.frame(schemas.ALERTS_SCHEMA, rows)

    def hourly(self, *rows: dict) -> DataFrame:
        return self.frame(schemas.DELAY_SUMMARY_SCHEMA, rows)

    def history(self, *rows: dict) -> DelayHistory:
        return DelayHistory.of(self.hourly(*rows))

    def schedule(self, trips: Rows, calendar: Rows, stop_times: Rows = ()) -> Schedule:
        return Schedule(
            self.frame(schemas.TRIPS_SCHEMA, trips),
            self.frame(schemas.SERVICE_CALENDAR_SCHEMA, calendar),
            self.frame(schemas.STOP_TIMES_SCHEMA, stop_times),
        )
