-- uses: judged_events, dated_timetable
WITH arrivals AS (
    SELECT DISTINCT service_date, trip_id, route_id, direction_id, stop_id, stop_timestamp
    FROM judged_events
    WHERE NOT rostered
)
SELECT a.*, t.trip_id AS matched_trip_id, stop_timestamp - scheduled_epoch AS offset_sec
FROM (FROM arrivals WHERE COLUMNS(*) IS NOT NULL) AS a
LEFT JOIN dated_timetable AS t
  ON t.service_date = a.service_date AND t.route_id = a.route_id
 AND t.direction_id = a.direction_id AND t.stop_id = a.stop_id
 AND stop_timestamp BETWEEN scheduled_epoch - 3600 AND scheduled_epoch + 3600
QUALIFY row_number() OVER (PARTITION BY a ORDER BY abs(offset_sec), scheduled_epoch, t.trip_id) = 1
