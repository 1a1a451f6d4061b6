-- uses: delay_history, scheduled_duration
WITH recent AS (
    SELECT line, as_of,
           round_even(sum(w50) / sum(n), 0)::BIGINT AS p50,
           round_even(sum(w90) / sum(n), 0)::BIGINT AS p90,
           sum(n)::BIGINT AS n_observations
    FROM delay_history
    WHERE service_date >= as_of - 30
    GROUP BY ALL
)
SELECT line, as_of, p50 / 10 AS delay_p50_sec, p90 / 10 AS delay_p90_sec, scheduled_duration_sec,
       round_even((scheduled_duration_sec * 10 + p50) / 10, 0) AS typical_trip_sec,
       round_even((scheduled_duration_sec * 10 + p90) / 10, 0) AS p90_trip_sec,
       n_observations
FROM recent LEFT JOIN scheduled_duration USING (line)
