-- uses: event_delays
WITH reports AS (
    FROM event_delays
    WHERE stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_date, trip_id, line, direction_id, stop_sequence
        ORDER BY stop_timestamp DESC, arrival_delay_sec DESC
    ) = 1
)
SELECT service_date, trip_id, line, direction_id,
       count(*) AS stops_seen,
       min(stop_sequence) AS first_sequence,
       max(stop_sequence) AS last_sequence,
       first(arrival_delay_sec ORDER BY stop_sequence) AS start_delay_sec,
       last(arrival_delay_sec ORDER BY stop_sequence) AS end_delay_sec,
       last(stop_timestamp ORDER BY stop_sequence) - first(stop_timestamp ORDER BY stop_sequence)
           AS observed_sec
FROM reports
GROUP BY service_date, trip_id, line, direction_id
HAVING stops_seen >= 2
