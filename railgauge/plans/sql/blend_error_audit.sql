-- uses: event_delays, delay_history
WITH pooled AS (
    SELECT line, date_trunc('month', service_date)::DATE AS month, count(*) AS n,
           round(quantile_cont(arrival_delay_sec, 0.5), 1) AS pooled_p50_sec,
           round(quantile_cont(arrival_delay_sec, 0.9), 1) AS pooled_p90_sec
    FROM event_delays
    GROUP BY ALL
), blended AS (
    SELECT line, date_trunc('month', service_date)::DATE AS month,
           round_even(sum(w50) / sum(n), 0) / 10 AS blended_p50_sec,
           round_even(sum(w90) / sum(n), 0) / 10 AS blended_p90_sec
    FROM delay_history
    GROUP BY ALL
)
SELECT *,
       round(blended_p50_sec - pooled_p50_sec, 1) AS p50_error_sec,
       round(blended_p90_sec - pooled_p90_sec, 1) AS p90_error_sec
FROM pooled JOIN blended USING (line, month)
