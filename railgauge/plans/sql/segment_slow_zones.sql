-- uses: event_delays
WITH reports AS (
    FROM event_delays
    WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_date, trip_id, line, direction_id, stop_sequence
        ORDER BY stop_timestamp DESC, arrival_delay_sec DESC, stop_id DESC
    ) = 1
), steps AS (
    SELECT line, direction_id, lag(stop_id) OVER run AS from_stop_id, stop_id AS to_stop_id,
           service_date - dayofweek(service_date)::INT AS week,
           arrival_delay_sec - lag(arrival_delay_sec) OVER run AS gain
    FROM reports
    WINDOW run AS (PARTITION BY service_date, trip_id, line, direction_id ORDER BY stop_sequence)
    QUALIFY gain IS NOT NULL
), usual AS (
    SELECT line, direction_id, from_stop_id, to_stop_id, median(gain) AS usual_gain
    FROM steps
    GROUP BY ALL
)
SELECT line, direction_id, from_stop_id, to_stop_id, week,
       count(*) AS passages,
       median(gain) AS median_gain_sec,
       median(gain) - max(usual_gain) AS excess_sec
FROM steps JOIN usual USING (line, direction_id, from_stop_id, to_stop_id)
GROUP BY ALL
