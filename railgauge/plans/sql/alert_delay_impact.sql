-- uses: alert_occurrences, local_arrivals
SELECT id, a.route_id, a.direction_id, start,
       count(*) FILTER (arrived >= start) AS n_during,
       avg(arrival_delay_sec) FILTER (arrived >= start) AS mean_during_sec,
       count(*) FILTER (arrived < start) AS n_before,
       avg(arrival_delay_sec) FILTER (arrived < start) AS mean_before_sec
FROM (FROM alert_occurrences WHERE "end" > start) AS a
LEFT JOIN local_arrivals AS e
  ON e.route_id = a.route_id AND arrived >= start - INTERVAL 7 DAY AND arrived < "end"
 AND a.direction_id IS DISTINCT FROM (NOT e.direction_id)::INT
GROUP BY id, a.route_id, a.direction_id, start
