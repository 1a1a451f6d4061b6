-- uses: scheduled_roster, clock_hours
WITH calls AS (
    SELECT DISTINCT *, epoch(service_date)::HUGEINT + arrival_time AS wall
    FROM scheduled_roster JOIN stop_times USING (trip_id, static_version_key)
)
SELECT service_date, trip_id, static_version_key, stop_sequence, line, route_id, direction_id,
       stop_id, arrival_time,
       (if(is_skipped, wall_hour * 3600, wall) + behind_utc)::BIGINT AS scheduled_epoch
FROM calls LEFT JOIN clock_hours ON wall_hour = wall // 3600
