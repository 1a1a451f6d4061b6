-- uses: dated_timetable
WITH heard AS (
    SELECT route_id, epoch(service_date) / 3600 + floor(scheduled_arrival_time / 3600) AS wall_hour
    FROM stop_events
    WHERE stop_timestamp IS NOT NULL
    UNION
    SELECT route_id,
           floor(epoch(timezone('America/New_York', to_timestamp(stop_timestamp))) / 3600)
    FROM stop_events
    WHERE stop_timestamp BETWEEN 0 AND 1e10
), expected AS (
    SELECT service_date FROM stop_events UNION SELECT service_date FROM source_index
), due AS (
    SELECT DISTINCT route_id, service_date, floor(arrival_time / 3600)::BIGINT AS hour,
           epoch(service_date) / 3600 + hour AS wall_hour
    FROM dated_timetable
    WHERE arrival_time IS NOT NULL
      AND service_date >= (SELECT min(service_date) FROM expected)
      AND service_date <= (SELECT max(service_date) FROM expected)
)
SELECT s.route_id, s.service_date,
       min(s.hour) AS first_hour, max(s.hour) AS last_hour, count(*) AS scheduled_hours
FROM (FROM due ANTI JOIN heard USING (route_id, wall_hour)) AS s
ASOF LEFT JOIN (FROM due SEMI JOIN heard USING (route_id, wall_hour)) AS h
  ON s.route_id = h.route_id AND s.service_date = h.service_date AND s.hour > h.hour
GROUP BY s.route_id, s.service_date, h.hour
