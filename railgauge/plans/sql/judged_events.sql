-- uses: scheduled_roster, clock_hours
-- Every stop event with its line, its delay and whether its trip was scheduled that day.
WITH timed AS (
    SELECT *, epoch(service_date)::HUGEINT + scheduled_arrival_time AS wall FROM stop_events
)
SELECT e.* EXCLUDE (wall),
       coalesce(branch_route_id, route_id) AS line,
       coalesce(route_id = 'Red', false) AND branch_route_id IS NULL AS unbranched,
       is_repeated,
       if(is_skipped, wall_hour * 3600, wall) + behind_utc AS due,
       stop_timestamp - due AS delay,
       EXISTS (
           FROM scheduled_roster AS r
           WHERE r.service_date = e.service_date AND r.trip_id = e.trip_id
       ) AS rostered
FROM timed AS e LEFT JOIN clock_hours ON wall_hour = wall // 3600
