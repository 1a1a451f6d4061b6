-- uses: event_delays
WITH calls AS (
    FROM event_delays
    WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL AND line <> 'Red'
    QUALIFY row_number() OVER (
        PARTITION BY service_date, trip_id, line, direction_id, stop_sequence
        ORDER BY stop_timestamp DESC, arrival_delay_sec DESC, stop_id DESC
    ) = 1
), rides AS (
    SELECT line, direction_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
           date_trunc('month', service_date)::DATE AS month,
           b.stop_timestamp - a.stop_timestamp AS ride,
           ride - b.arrival_delay_sec + a.arrival_delay_sec AS planned
    FROM calls AS a JOIN calls AS b USING (service_date, trip_id, line, direction_id)
    WHERE a.stop_sequence < b.stop_sequence AND a.stop_id <> b.stop_id AND ride >= 0
)
SELECT line, direction_id, from_stop_id, to_stop_id, month, count(*) AS rides,
       round(quantile_cont(planned, 0.5), 1) AS planned_p50_sec,
       round(quantile_cont(ride, 0.5), 1) AS ride_p50_sec,
       round(quantile_cont(ride, 0.9), 1) AS ride_p90_sec
FROM rides
GROUP BY ALL
