-- uses: event_delays, dated_timetable
WITH arrivals AS (
    SELECT *, stop_timestamp - arrival_delay_sec AS due
    FROM event_delays
    WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_date, trip_id, route_id, direction_id, stop_sequence, stop_id
        ORDER BY stop_timestamp DESC, arrival_delay_sec DESC
    ) = 1
), planned AS (
    SELECT a.*, c.route_id AS to_route_id, c.direction_id AS to_direction_id,
           min(c.scheduled_epoch - a.due) AS planned_wait
    FROM arrivals AS a JOIN dated_timetable AS c
      ON a.service_date = c.service_date AND a.stop_id = c.stop_id
    WHERE c.route_id <> a.route_id AND c.direction_id IS NOT NULL AND c.scheduled_epoch >= a.due
    GROUP BY ALL
), waited AS (
    SELECT p.*, min(b.stop_timestamp - p.stop_timestamp) AS wait
    FROM planned AS p LEFT JOIN arrivals AS b
      ON b.service_date = p.service_date AND b.stop_id = p.stop_id AND b.route_id = p.to_route_id
     AND b.direction_id = p.to_direction_id AND b.stop_timestamp >= p.stop_timestamp
    GROUP BY ALL
)
SELECT stop_id, route_id AS from_route_id, to_route_id, to_direction_id,
       count(*) AS transfers, count(*) - count(wait) AS stranded,
       round(quantile_cont(planned_wait, 0.5) FILTER (wait IS NOT NULL), 1) AS planned_p50_sec,
       round(quantile_cont(wait, 0.5), 1) AS wait_p50_sec,
       round(quantile_cont(wait, 0.9), 1) AS wait_p90_sec
FROM waited
GROUP BY ALL
