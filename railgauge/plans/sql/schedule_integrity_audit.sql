WITH listed AS (
    SELECT DISTINCT * FROM trips
), calls AS (
    SELECT DISTINCT * FROM stop_times
), services AS (
    SELECT DISTINCT route_id, service_id, static_version_key FROM service_calendar
), findings(static_version_key, finding, subject) AS (
    SELECT static_version_key, 'trip', [trip_id] FROM listed
    UNION
    SELECT static_version_key, 'no stops', [trip_id]
    FROM listed ANTI JOIN calls USING (trip_id, static_version_key)
    UNION
    SELECT static_version_key, 'never scheduled', [trip_id]
    FROM listed ANTI JOIN services USING (route_id, service_id, static_version_key)
    UNION
    SELECT static_version_key, 'orphan', [trip_id]
    FROM calls ANTI JOIN listed USING (trip_id, static_version_key)
    UNION
    SELECT static_version_key, 'no trips', [route_id, service_id]
    FROM services ANTI JOIN listed USING (route_id, service_id, static_version_key)
    UNION
    SELECT static_version_key, 'untimed', [trip_id, stop_sequence::VARCHAR]
    FROM calls WHERE arrival_time IS NULL
    UNION
    SELECT static_version_key, 'backward', [trip_id]
    FROM calls AS a JOIN calls AS b USING (trip_id, static_version_key)
    WHERE a.stop_sequence < b.stop_sequence AND a.arrival_time > b.arrival_time
)
SELECT static_version_key,
       count(*) FILTER (finding = 'trip') AS n_trips,
       count(*) FILTER (finding = 'no stops') AS trips_without_stops,
       count(*) FILTER (finding = 'never scheduled') AS trips_never_scheduled,
       count(*) FILTER (finding = 'orphan') AS orphan_trip_ids,
       count(*) FILTER (finding = 'no trips') AS services_without_trips,
       count(*) FILTER (finding = 'untimed') AS untimed_stops,
       count(*) FILTER (finding = 'backward') AS backward_trip_ids
FROM findings
GROUP BY static_version_key
