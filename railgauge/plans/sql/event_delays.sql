-- uses: judged_events
SELECT service_date, trip_id, line, route_id, direction_id, stop_sequence, stop_id, stop_timestamp,
       ((scheduled_arrival_time % 86400 + 86400) % 86400 // 3600)::INT AS hour,
       try_cast(delay AS BIGINT) AS arrival_delay_sec
FROM judged_events
WHERE rostered AND NOT unbranched AND abs(delay) <= 3600
  AND route_id IS NOT NULL AND direction_id IS NOT NULL
