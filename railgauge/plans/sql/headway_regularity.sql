-- uses: event_delays
WITH arrivals AS (
    SELECT service_date, route_id, direction_id, stop_id, trip_id, min(stop_timestamp) AS arrived
    FROM event_delays
    WHERE stop_id IS NOT NULL
    GROUP BY ALL
), spacing AS (
    SELECT *, arrived - lag(arrived) OVER (
        PARTITION BY service_date, route_id, direction_id, stop_id ORDER BY arrived
    ) AS gap
    FROM arrivals
)
SELECT route_id, direction_id, stop_id, date_trunc('month', service_date)::DATE AS month,
       count(*) AS gaps, avg(gap) AS mean_gap_sec, max(gap) AS max_gap_sec,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_sec
FROM spacing
WHERE gap IS NOT NULL
GROUP BY ALL
