WITH seen AS (
    SELECT *, timezone('America/New_York', to_timestamp(stop_timestamp)) AS arrived
    FROM stop_events
    WHERE trip_id IS NOT NULL AND stop_timestamp BETWEEN -1e11 AND 1e12
)
SELECT service_date, route_id, stop_id, count(DISTINCT trip_id) AS n_trips,
       min(stop_timestamp) AS first_timestamp, max(stop_timestamp) AS last_timestamp
FROM seen
WHERE EXISTS (
    FROM alert_snapshots
    WHERE effect = 'NO_SERVICE'
      AND informed_entity_route_id = route_id AND informed_entity_stop_id = stop_id
      AND active_period_start_datetime <= arrived AND arrived < active_period_end_datetime
)
GROUP BY ALL
