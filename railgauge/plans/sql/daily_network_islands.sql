-- uses: dated_timetable
WITH RECURSIVE links AS (
    SELECT DISTINCT service_date, a.stop_id AS one, b.stop_id AS other
    FROM dated_timetable AS a
    JOIN dated_timetable AS b USING (service_date, trip_id, static_version_key)
), reached(service_date, stop_id, source) AS (
    SELECT service_date, one, min(other) FROM links GROUP BY ALL
    UNION
    SELECT service_date, other, source
    FROM reached JOIN links USING (service_date)
    WHERE one = stop_id AND source < other
), islands AS (
    SELECT service_date, stop_id, min(source) AS island_id FROM reached GROUP BY ALL
)
SELECT service_date, island_id,
       count(DISTINCT stop_id) AS n_stops,
       count(DISTINCT line) AS n_lines,
       row_number() OVER (PARTITION BY service_date ORDER BY n_stops DESC, island_id) = 1 AS is_main
FROM islands JOIN dated_timetable USING (service_date, stop_id)
GROUP BY service_date, island_id
