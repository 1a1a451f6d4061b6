-- uses: judged_events
SELECT * EXCLUDE (unbranched, is_repeated, due, delay, rostered),
       try_cast(due AS BIGINT) AS scheduled_epoch,
       try_cast(delay AS BIGINT) AS arrival_delay_sec
FROM judged_events
WHERE rostered AND NOT unbranched
  AND stop_timestamp IS NOT NULL AND scheduled_arrival_time IS NOT NULL
