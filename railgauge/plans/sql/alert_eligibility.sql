-- uses: judged_alerts
SELECT id, route_id, direction_id, start, effect_ok, duration_ok, scope_ok, header_ok, eligible
FROM judged_alerts
