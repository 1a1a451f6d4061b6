-- uses: schedule_footprint, claimed_days
WITH served AS (
    SELECT DISTINCT line, service_date, stop_id, true AS present FROM schedule_footprint
), days AS (
    SELECT DISTINCT line, service_date FROM served
), usual AS (
    SELECT line, stop_id
    FROM served AS s
    GROUP BY line, stop_id
    HAVING 2 * count(*) > (SELECT count(*) FROM days AS d WHERE d.line = s.line)
), gaps AS (
    SELECT line, service_date,
           count(*) AS usual_stops,
           count(*) - count(present) AS missing_stops,
           string_agg(stop_id, ',' ORDER BY stop_id) FILTER (present IS NULL) AS missing_stop_ids
    FROM days JOIN usual USING (line) LEFT JOIN served USING (line, service_date, stop_id)
    GROUP BY line, service_date
    HAVING missing_stops > 0
)
SELECT gaps.*, effect
FROM gaps
LEFT JOIN claimed_days
  ON date = service_date AND route_id = if(line IN ('Red-A', 'Red-B'), 'Red', line)
