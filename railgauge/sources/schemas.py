"""Declared schemas for all datasets. Files are cast to these schemas on read."""

UNDATED_STOP_EVENTS_SCHEMA = """
    trip_id string, route_id string, branch_route_id string,
    direction_id boolean, stop_sequence int, stop_id string,
    stop_timestamp bigint, scheduled_arrival_time bigint
"""

STOP_EVENTS_SCHEMA = f"service_date date, {UNDATED_STOP_EVENTS_SCHEMA}"

QUARANTINE_SCHEMA = f"{STOP_EVENTS_SCHEMA}, outcome string"

TRIPS_SCHEMA = """
    trip_id string, route_id string, branch_route_id string, direction_id boolean,
    service_id string, static_version_key bigint
"""

STOP_TIMES_SCHEMA = """
    trip_id string, static_version_key bigint, stop_sequence int, stop_id string,
    arrival_time bigint
"""

SERVICE_CALENDAR_SCHEMA = (
    "service_date int, route_id string, service_id string, static_version_key bigint"
)

# Alert archive columns as (source name, data type, name in this package).
ALERT_ARCHIVE_COLUMNS = (
    ("id", "bigint", "id"),
    ("effect", "string", "effect"),
    ("cause", "string", "cause"),
    ("header_text.translation.text", "string", "header"),
    ("active_period.start_datetime", "timestamp_ntz", "start"),
    ("active_period.end_datetime", "timestamp_ntz", "end"),
    ("informed_entity.route_id", "string", "route_id"),
    ("informed_entity.direction_id", "int", "direction_id"),
    ("informed_entity.stop_id", "string", "stop_id"),
    ("last_modified_datetime", "timestamp_ntz", "stamp"),
)

ALERT_SNAPSHOTS_SCHEMA = ", ".join(
    f"`{name}` {data_type}" for _, data_type, name in ALERT_ARCHIVE_COLUMNS
)

SOURCE_INDEX_SCHEMA = "service_date date, last_modified timestamp, file_url string"

MANIFEST_SCHEMA = "service_date date, last_modified timestamp, status string"

LINE_LABELS_SCHEMA = (
    "line string, label string, destination_false string, destination_true string"
)

EFFECT_LABELS_SCHEMA = "effect string, label string, description string"

DELAY_SUMMARY_SCHEMA = """
    service_date date, line string, route_id string, direction_id boolean, hour int,
    delay_p50_sec double, delay_p90_sec double, n bigint
"""

FOOTPRINT_SCHEMA = "service_date date, line string, route_id string, direction_id boolean, stop_id string"

DELAY_SKETCHES_SCHEMA = "line string, service_date date, n bigint, sketch binary"

ALERTS_SCHEMA = """
    id bigint, route_id string, direction_id int, effect string, cause string, header string,
    `start` timestamp_ntz, `end` timestamp_ntz, n_stops bigint
"""

OVERVIEW_DOCUMENT_SCHEMA = """
    generated_at string, window_days int, availability_window_days int, as_of date,
    lines array<struct<
        line: string, delay_p50_sec: double, delay_p90_sec: double,
        scheduled_duration_sec: double, typical_trip_sec: double, p90_trip_sec: double,
        n_observations: bigint, availability_pct_last_year: double,
        normal_days_last_year: bigint, classifiable_days_last_year: bigint,
        trend: array<struct<service_date: date, delay_p50_sec: double>>
    >>
"""

LINE_DOCUMENT_SCHEMA = """
    line string, route_id string,
    by_direction map<string, array<struct<
        service_date: date, delay_p50_sec: double, delay_p90_sec: double
    >>>,
    status_ranges array<struct<
        `start`: date, `end`: date, days: int, effect: string, reason: string
    >>
"""
