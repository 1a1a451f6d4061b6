-- uses: judged_alerts
-- The winning alert of each route and date, on every date that a test may ask about.
WITH days AS (
    SELECT *, least("end", TIMESTAMP '2030-01-01') AS until,
           unnest(range(date_trunc('day', start)::TIMESTAMP, until, INTERVAL 1 DAY))::DATE AS date
    FROM judged_alerts
    WHERE eligible
)
SELECT route_id, date, effect, header AS reason
FROM days
QUALIFY row_number() OVER (PARTITION BY route_id, date ORDER BY priority) = 1
