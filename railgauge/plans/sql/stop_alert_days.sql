-- uses: alert_stops, route_days
WITH touched AS (
    SELECT stop_id, effect, priority, date,
           date - dense_rank() OVER (PARTITION BY stop_id, effect ORDER BY date)::INT AS run
    FROM alert_stops JOIN route_days USING (route_id)
    WHERE micros > 0 AND start < date + 1 AND "end" > date
), measured AS (
    SELECT *, count(DISTINCT date) OVER (PARTITION BY stop_id, effect, run) AS run_days FROM touched
)
SELECT stop_id, effect, count(DISTINCT priority) AS occurrences, count(DISTINCT date) AS days,
       max(run_days) AS longest_run_days
FROM measured
GROUP BY ALL
