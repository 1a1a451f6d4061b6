WITH tracked(tracked_route) AS (
    FROM unnest(['Red', 'Orange', 'Blue', 'Green-B', 'Green-C', 'Green-D', 'Green-E', 'Mattapan'])
)
SELECT tracked_route,
       CASE WHEN informed_entity_route_id IS NULL THEN 'missing_route'
            WHEN tracked_route IS NULL THEN 'other_route'
            WHEN tracked_route <> informed_entity_route_id THEN 'misspelt_route'
            WHEN active_period_start_datetime IS NULL THEN 'missing_start'
            WHEN active_period_start_datetime < TIMESTAMP '2023-01-01' THEN 'too_old'
            ELSE 'kept' END AS outcome,
       count(*) AS snapshots,
       count(DISTINCT id) AS alert_ids
FROM alert_snapshots
LEFT JOIN tracked ON lower(tracked_route) = lower(trim(informed_entity_route_id))
GROUP BY ALL
