-- uses: scheduled_roster
SELECT DISTINCT service_date, line, route_id, direction_id, stop_id
FROM scheduled_roster JOIN stop_times USING (trip_id, static_version_key)
