SELECT service_date, trip_id,
       count(DISTINCT stop_sequence) OVER run AS stops_seen,
       count(*) OVER run AS reports,
       stop_sequence AS last_sequence, stop_timestamp AS last_timestamp, stop_id AS last_stop_id
FROM stop_events
WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_timestamp IS NOT NULL
WINDOW run AS (PARTITION BY service_date, trip_id)
QUALIFY row_number() OVER (
    run ORDER BY stop_sequence DESC, stop_timestamp DESC, stop_id DESC NULLS LAST
) = 1
