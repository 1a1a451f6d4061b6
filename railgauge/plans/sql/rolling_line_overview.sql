-- uses: delay_history
WITH dates AS (
    SELECT unnest(generate_series(min(first_date), max(as_of), INTERVAL 1 DAY))::DATE AS date
    FROM delay_history
), blends AS (
    SELECT date, line,
           round_even(sum(w50) / sum(n), 0)::BIGINT / 10 AS delay_p50_sec,
           round_even(sum(w90) / sum(n), 0)::BIGINT / 10 AS delay_p90_sec,
           sum(n)::BIGINT AS n_observations
    FROM dates JOIN delay_history ON service_date BETWEEN date - 30 AND date
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY date ORDER BY delay_p50_sec DESC, line)::INT AS rank
FROM blends
