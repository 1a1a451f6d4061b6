-- uses: event_delays
WITH windowed AS (
    SELECT *, (stop_timestamp // 900 - unnest([0, 1, 2, 3])) * 900 AS window_start FROM event_delays
)
SELECT line, window_start, count(*) AS n, count(*) FILTER (arrival_delay_sec > 240) AS n_late,
       avg(arrival_delay_sec) AS mean_delay_sec, max(arrival_delay_sec) AS max_delay_sec
FROM windowed
GROUP BY ALL
