WITH versions AS (
    SELECT static_version_key AS newer, lag(static_version_key) OVER (ORDER BY newer) AS older
    FROM trips
    GROUP BY static_version_key
    QUALIFY older IS NOT NULL
), lists AS (
    SELECT trip_id, static_version_key,
           list(stop_id ORDER BY stop_sequence) AS stops,
           list(arrival_time ORDER BY stop_sequence) AS times
    FROM (SELECT DISTINCT * FROM stop_times)
    GROUP BY ALL
), described AS (
    SELECT DISTINCT trip_id, static_version_key, route_id, stops, times,
           (route_id, branch_route_id, direction_id, service_id) AS assignment
    FROM trips LEFT JOIN lists USING (trip_id, static_version_key)
)
SELECT newer AS static_version_key, trip_id, older AS previous_version_key,
       coalesce(n.route_id, o.route_id) AS route_id,
       CASE WHEN o.route_id IS NULL THEN 'added'
            WHEN n.route_id IS NULL THEN 'removed'
            WHEN n.stops IS DISTINCT FROM o.stops THEN 'stops_changed'
            WHEN n.times IS DISTINCT FROM o.times THEN 'retimed'
            WHEN n.assignment IS DISTINCT FROM o.assignment THEN 'reassigned' END AS change
FROM (FROM described JOIN versions ON static_version_key = newer) AS n
FULL JOIN (FROM described JOIN versions ON static_version_key = older) AS o
    USING (trip_id, newer, older)
WHERE change IS NOT NULL
