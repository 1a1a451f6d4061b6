-- uses: event_delays
WITH arrivals AS (
    SELECT date_trunc('month', service_date)::DATE AS month, line, direction_id,
           arrival_delay_sec AS delay
    FROM event_delays
    WHERE line <> 'Red'
)
SELECT CASE WHEN direction_id IS NOT NULL THEN 'month_line_direction'
            WHEN month IS NOT NULL AND line IS NOT NULL THEN 'month_line'
            WHEN month IS NOT NULL THEN 'month'
            WHEN line IS NOT NULL THEN 'line'
            ELSE 'all' END AS level,
       month, line, direction_id,
       count(*) AS n,
       count(*) FILTER (delay <= 60) AS n_good,
       count(*) FILTER (delay BETWEEN 61 AND 240) AS n_warn,
       count(*) FILTER (delay > 240) AS n_bad,
       avg(delay) AS mean_delay_sec
FROM arrivals
GROUP BY GROUPING SETS ((month, line, direction_id), (month, line), (month), (line), ())
HAVING n > 0
