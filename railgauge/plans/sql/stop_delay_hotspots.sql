-- uses: event_delays
SELECT stop_id, count(*) AS n, count(DISTINCT route_id) AS routes,
       round(quantile_cont(arrival_delay_sec, 0.5), 1) AS delay_p50_sec,
       round(quantile_cont(arrival_delay_sec, 0.9), 1) AS delay_p90_sec,
       100 * count(*) FILTER (arrival_delay_sec > 240) / count(*) AS late_pct,
       row_number() OVER (ORDER BY delay_p90_sec DESC, stop_id)::INT AS rank
FROM event_delays
WHERE stop_id IS NOT NULL
GROUP BY stop_id
