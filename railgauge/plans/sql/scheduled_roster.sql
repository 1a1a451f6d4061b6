-- uses: service_days
SELECT DISTINCT service_date, trip_id, static_version_key,
       coalesce(branch_route_id, route_id) AS line, route_id, direction_id, service_id
FROM trips JOIN service_days USING (route_id, service_id, static_version_key)
WHERE route_id <> 'Red' OR branch_route_id IS NOT NULL
