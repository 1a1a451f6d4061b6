-- uses: rostered_events
SELECT *, coalesce(branch_route_id, route_id) AS line
FROM rostered_events
WHERE route_id IS DISTINCT FROM 'Red' OR branch_route_id IS NOT NULL
