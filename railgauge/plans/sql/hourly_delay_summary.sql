-- uses: event_delays
SELECT service_date, line, route_id, direction_id, hour,
       round(quantile_cont(arrival_delay_sec, 0.5), 1) + 0.0 AS delay_p50_sec,
       round(quantile_cont(arrival_delay_sec, 0.9), 1) + 0.0 AS delay_p90_sec,
       count(*) AS n
FROM event_delays
GROUP BY ALL
