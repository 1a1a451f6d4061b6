-- uses: direction_delay_series, line_status_ranges
SELECT s.line, route_id, direction_id, service_date, effect,
       coalesce(effect IN ('NO_SERVICE', 'REDUCED_SERVICE', 'MODIFIED_SERVICE', 'DETOUR',
                           'UNKNOWN_EFFECT'), false) AS masked,
       if(masked, NULL, s.delay_p50_sec) AS delay_p50_sec,
       if(masked, NULL, s.delay_p90_sec) AS delay_p90_sec
FROM direction_delay_series AS s
LEFT JOIN line_status_ranges AS r ON r.line = s.line AND service_date BETWEEN start AND "end"
