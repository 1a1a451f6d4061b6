-- uses: judged_alerts
SELECT id, route_id, direction_id, effect, cause, header, start, "end", n_stops
FROM judged_alerts
WHERE eligible
