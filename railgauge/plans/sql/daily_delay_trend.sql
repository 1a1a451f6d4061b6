-- uses: delay_history
SELECT line, service_date,
       round_even(sum(w50) / sum(n), 0)::BIGINT / 10 AS delay_p50_sec,
       sum(n)::BIGINT AS n
FROM delay_history
WHERE service_date >= as_of - 30
GROUP BY ALL
