-- uses: judged_events
SELECT service_date, route_id,
       CASE WHEN stop_timestamp IS NULL OR scheduled_arrival_time IS NULL THEN 'missing_time'
            WHEN NOT rostered THEN 'unrostered'
            WHEN unbranched THEN 'unbranched'
            WHEN is_repeated THEN 'ambiguous_time'
            WHEN delay IS NULL OR abs(delay) > 3600 THEN 'implausible'
            WHEN route_id IS NULL OR direction_id IS NULL THEN 'missing_key'
            ELSE 'kept' END AS outcome,
       count(*) AS n
FROM judged_events
GROUP BY ALL
