-- uses: tracked_snapshots, judged_alerts
-- Every occurrence, once for each stop that it names.
SELECT DISTINCT a.*, stop_id
FROM judged_alerts AS a
JOIN tracked_snapshots AS s
  ON s.id = a.id AND s.route_id = a.route_id AND s.start = a.start
 AND s.direction_id IS NOT DISTINCT FROM a.direction_id
WHERE stop_id IS NOT NULL
