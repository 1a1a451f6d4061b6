-- uses: delay_history, masked_delay_series
SELECT line, direction_id, dayofweek(service_date)::INT AS weekday, hour,
       count(DISTINCT service_date) AS days,
       sum(n)::BIGINT AS n,
       round_even(sum(w50) / sum(n), 0)::BIGINT / 10 AS delay_p50_sec,
       round_even(sum(w90) / sum(n), 0)::BIGINT / 10 AS delay_p90_sec
FROM delay_history JOIN masked_delay_series USING (line, route_id, direction_id, service_date)
WHERE NOT masked
GROUP BY ALL
