-- uses: delay_history
SELECT line, route_id, direction_id, service_date,
       round_even(sum(w50) / sum(n), 0)::BIGINT / 10 AS delay_p50_sec,
       round_even(sum(w90) / sum(n), 0)::BIGINT / 10 AS delay_p90_sec
FROM delay_history
WHERE service_date >= as_of - 365
GROUP BY ALL
