"""Synthetic transit feeds with a few rows sampled from small pools of edge-case values.

This makes ties, duplicates, nulls, boundary values, DST transitions and extreme values common.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from random import Random

from railgauge.sources import schemas
from tests.builders import to_epoch, write_archive, write_table

DATES = [
    *(date(2025, 8, 28) + timedelta(n) for n in (0, 7, 8, 9, 10)),
    *(date(2025, 11, 1) + timedelta(n) for n in (0, 1)),
    *(date(2026, 3, 7) + timedelta(n) for n in (0, 1)),
    *(date(2026, 8, 5) + timedelta(n) for n in (0, 1, 2, 13, 24, 25, 26, 27, 30, 31)),
]
DATE_WITHOUT_EVENTS = DATES[2]
DATE_WITHOUT_TIMES = DATES[-5]
DATE_WITHOUT_SERVICE = DATES[-4]
ROUTES = ["Red", "Blue", "Orange", "Dock/Loop", "_spur: 50% é"]
STOPS = ["hub", "hub", "a", "B", "c", "d,e", "é", "😀", "", "￮"]
SEQUENCES = [-70, -1, 0, 1, 63, 64, 200]
TIMES = [
    -60,
    3600,
    5400,
    7200,
    9000,
    28800,
    28860,
    29700,
    30600,
    50000,
    72000,
    91800,
    95400,
]
DELAYS = [-3601, -3600, -61, -1, 0, 0, 5, 60, 61, 240, 241, 300, 1141, 1200, 3600, 3601]
EFFECTS = [
    "NO_SERVICE",
    "NO_SERVICE",
    "REDUCED_SERVICE",
    "SIGNIFICANT_DELAYS",
    "DETOUR",
    "OTHER_EFFECT",
    "UNKNOWN_EFFECT",
    "ACCESSIBILITY_ISSUE",
    "detour",
    "",
    None,
]
HEADERS = [
    "Coaches replace trains",
    "Trains crawl near Hub",
    ' "Quoted",\nthen a second line \\ ',
    "PARKING closed",
    "😀" * 42 + "red LINE garage",
    "😀" * 43 + "Red Line garage",
    "",
    None,
]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_trips(rng: Random) -> list[dict]:
    trips = []
    for trip_number in range(30):
        for version in (1, 2, 5):
            route = (
                ROUTES[trip_number % 5] if rng.random() < 0.9 else rng.choice(ROUTES)
            )
            branches = (
                ["Red-A", "Red-B", "Red", None]
                if route == "Red"
                else [None] * 9 + ["Blue"]
            )
            trips.append(
                {
                    "trip_id": f"t{trip_number}",
                    "route_id": route,
                    "branch_route_id": rng.choice(branches),
                    "direction_id": rng.choice([trip_number % 2 == 0] * 5 + [None]),
                    "service_id": rng.choice(["daily"] * 5 + ["extra", "never"]),
                    "static_version_key": version,
                }
            )
    return rng.sample(trips, 80)


def _generate_stop_times(rng: Random) -> list[dict]:
    rows = []
    for trip_number in range(2, 32):
        for version in (1, 2, 5, 7):
            # Most versions of a trip share a seed, so they have the same stop pattern.
            pattern_rng = Random(trip_number if rng.random() < 0.7 else rng.random())
            times = sorted(pattern_rng.choices(TIMES, k=pattern_rng.randint(1, 4)))
            sequences = sorted(pattern_rng.sample(SEQUENCES, len(times)))
            rows += [
                {
                    "trip_id": f"t{trip_number}",
                    "static_version_key": version,
                    "stop_sequence": sequence,
                    "stop_id": pattern_rng.choice(STOPS),
                    "arrival_time": rng.choice([seconds] * 10 + [None, 28800]),
                }
                for sequence, seconds in zip(sequences, times, strict=True)
            ]
    return rows


def _generate_calendar(rng: Random) -> list[dict]:
    date_keys = [
        int(day.strftime("%Y%m%d")) for day in DATES if day != DATE_WITHOUT_SERVICE
    ]
    return [
        {
            "service_date": date_key,
            "route_id": route,
            "service_id": rng.choice(["daily"] * 4 + ["extra", "unused"]),
            "static_version_key": rng.choice([1, 2, 2, 5, 9]),
        }
        for date_key in [*date_keys, 20260906, 20260230, 20261301, 0, -20260101]
        for route in rng.choices(ROUTES, k=9)
    ]


def _events(rng: Random, trips: list[dict], stop_times: list[dict]) -> list[dict]:
    rows = []
    for day in sorted(set(DATES) - {DATE_WITHOUT_EVENTS}):
        for trip in rng.sample(trips, 25):
            trip_id = rng.choice([trip["trip_id"]] * 8 + ["added"])
            key = (trip["trip_id"], trip["static_version_key"])
            trip_stops = [
                s for s in stop_times if (s["trip_id"], s["static_version_key"]) == key
            ]
            for stop_time in trip_stops + rng.choices(trip_stops or stop_times, k=2):
                scheduled = rng.choice(
                    [stop_time["arrival_time"] or 0] * 4 + [rng.choice(TIMES)]
                )
                observed = to_epoch(day, scheduled) + rng.choice(DELAYS)
                row = trip | stop_time | {"trip_id": trip_id}
                row["stop_timestamp"] = rng.choice(
                    [observed] * 40 + [0, observed * 1000, -(2**63)]
                )
                row["scheduled_arrival_time"] = rng.choice(
                    [scheduled] * 40 + [2**63 - 1]
                )
                row = {
                    name: None if rng.random() < 0.02 else v for name, v in row.items()
                }
                if day == DATE_WITHOUT_TIMES:
                    row["stop_timestamp"] = None
                rows.append(row | {"service_date": day})
    return rows


def _snapshots(rng: Random) -> list[dict]:
    def add_random_offset(timestamp: datetime, *hours: float) -> datetime:
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
        return timestamp + timedelta(hours=rng.choice(hours)) + jitter

    rows = []
    for _ in range(260):
        day = rng.choice([*DATES, date(2026, 5, 31), date(2023, 1, 1)])
        start = add_random_offset(datetime.combine(day, time()), 0, 0, 2.5, 8, 12)
        occurrence = {
            "id": rng.randrange(25),
            "route_id": rng.choice(
                ["Red", "Red", "Blue", "Blue", "Orange", "red", None]
            ),
            "direction_id": rng.choice([None, None, 0, 1, 2]),
            "start": rng.choice([start] * 20 + [None]),
        }
        duration = rng.choice([-1, 0, 2, 6, 12, 12, 24, 48, 100])
        text_fields = {"effect": rng.choice(EFFECTS), "header": rng.choice(HEADERS)}
        for _ in range(rng.randint(1, 7)):
            revision = {
                "cause": rng.choice(["WORKS", "WEATHER", None]),
                "end": rng.choice(
                    [add_random_offset(start, duration, duration, 1)] * 9 + [None]
                ),
                "stop_id": rng.choice([*STOPS, None]) if occurrence["id"] % 3 else None,
                "stamp": rng.choice(
                    [add_random_offset(start, -48, -24, -24, 0, 30)] * 9 + [None]
                ),
            }
            if rng.random() < 0.25:
                text_fields = {
                    "effect": rng.choice(EFFECTS),
                    "header": rng.choice(HEADERS),
                }
            rows.append(occurrence | text_fields | revision)
    open_ended = {
        "start": datetime(2026, 9, 3),
        "end": datetime(9999, 12, 31),
        "stop_id": "hub",
    }
    return [
        *rows,
        rows[0] | open_ended | {"route_id": "Orange", "effect": "NO_SERVICE"},
    ]


def _generate_index_and_manifest(rng: Random) -> tuple[list[dict], list[dict]]:
    # This timestamp falls in the ambiguous hour at the end of DST in North America.
    base = datetime(2025, 11, 2, 8, 30, 0, 123456, UTC)
    timestamps = [
        base,
        base + timedelta(microseconds=1),
        base + timedelta(hours=1),
        None,
    ]
    file_urls = ["day.parquet"] * 6 + [' a "quoted", name\n', "", None]
    index = [
        {
            "service_date": day,
            "last_modified": rng.choice(timestamps),
            "file_url": rng.choice(file_urls),
        }
        for day in DATES[1:]
    ]
    manifest = [
        {
            "service_date": day,
            "last_modified": rng.choice(timestamps),
            "status": rng.choice(["ok", "ok", "empty"]),
        }
        for day in rng.sample(DATES, 14)
    ]
    return index, manifest


def write_edge_case_feeds(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    trips = _generate_trips(rng)
    stop_times = _generate_stop_times(rng)
    index, manifest = _generate_index_and_manifest(rng)
    line_labels = [
        {
            "line": "Red-A",
            "label": "zebra",
            "destination_false": "",
            "destination_true": "Hub",
        },
        {"line": "Red-B", "label": "Zebra"},
        {"line": "Blue", "label": "", "destination_false": "Énd"},
    ]
    effect_labels = [
        {"effect": "DETOUR", "label": "detour"},
        {"effect": "NO_SERVICE", "label": "", "description": "Nothing runs"},
    ]
    tables = {
        "trips": (schemas.TRIPS_SCHEMA, _add_duplicates(rng, trips)),
        "stop_times": (schemas.STOP_TIMES_SCHEMA, _add_duplicates(rng, stop_times)),
        "service_calendar": (
            schemas.SERVICE_CALENDAR_SCHEMA,
            _add_duplicates(rng, _generate_calendar(rng)),
        ),
        "stop_events": (
            schemas.STOP_EVENTS_SCHEMA,
            _add_duplicates(rng, _events(rng, trips, stop_times)),
        ),
        "source_index": (schemas.SOURCE_INDEX_SCHEMA, index),
        "ingest_manifest": (schemas.MANIFEST_SCHEMA, manifest),
        "line_labels": (schemas.LINE_LABELS_SCHEMA, line_labels),
        "effect_labels": (schemas.EFFECT_LABELS_SCHEMA, effect_labels),
    }
    for name, (schema, rows) in tables.items():
        write_table(output_dir / f"{name}.parquet", schema, rows)
    write_archive(
        output_dir / "alert_snapshots.parquet", _add_duplicates(rng, _snapshots(rng))
    )
