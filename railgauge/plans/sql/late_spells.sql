-- uses: event_delays
WITH late AS (
    SELECT *, stop_timestamp - lag(stop_timestamp) OVER (
        PARTITION BY line, direction_id ORDER BY stop_timestamp
    ) AS gap
    FROM event_delays
    WHERE arrival_delay_sec > 240
), numbered AS (
    SELECT *, count(*) FILTER (gap > 900) OVER (
        PARTITION BY line, direction_id ORDER BY stop_timestamp
    ) AS spell
    FROM late
)
SELECT line, direction_id,
       min(stop_timestamp) AS first_timestamp, max(stop_timestamp) AS last_timestamp,
       count(*) AS arrivals, count(DISTINCT trip_id) AS n_trips,
       max(arrival_delay_sec) AS max_delay_sec
FROM numbered
GROUP BY line, direction_id, spell
