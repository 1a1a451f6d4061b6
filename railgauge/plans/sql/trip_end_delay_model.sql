-- uses: observed_trip_times
WITH runs AS (
    SELECT line, direction_id, start_delay_sec AS x, end_delay_sec AS y,
           service_date >= max(service_date) OVER () - 30 AS held_out
    FROM observed_trip_times
    WHERE line <> 'Red'
), fits AS (
    SELECT line, direction_id, count(*) AS n_train,
           (n_train * sum(x * y) - sum(x) * sum(y))
               / (n_train * sum(x * x) - sum(x) * sum(x)) AS slope,
           avg(y) - slope * avg(x) AS intercept_sec
    FROM runs
    WHERE NOT held_out
    GROUP BY line, direction_id
    HAVING count(DISTINCT x) >= 2
)
SELECT line, direction_id, n_train,
       count(*) FILTER (held_out) AS n_test,
       intercept_sec, slope,
       avg(abs(intercept_sec + slope * x - y)) FILTER (held_out) AS test_mae_sec,
       avg(abs(x - y)) FILTER (held_out) AS baseline_mae_sec
FROM fits JOIN runs USING (line, direction_id)
GROUP BY line, direction_id, n_train, intercept_sec, slope
