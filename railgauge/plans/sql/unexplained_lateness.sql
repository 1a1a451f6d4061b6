-- uses: judged_alerts, local_arrivals, route_days
WITH judged AS (
    SELECT service_date, line, arrival_delay_sec > 240 AS late,
           EXISTS (
               FROM judged_alerts AS a
               WHERE a.route_id = e.route_id AND effect_ok AND header_ok
                 AND start <= arrived AND arrived < "end"
                 AND a.direction_id IS DISTINCT FROM (NOT e.direction_id)::INT
           ) AS explained
    FROM local_arrivals AS e
    WHERE route_id IN (SELECT route_id FROM route_days)
)
SELECT service_date, line, count(*) AS arrivals, count(*) FILTER (late) AS late_arrivals,
       count(*) FILTER (late AND NOT explained) AS unexplained_arrivals
FROM judged
GROUP BY ALL
