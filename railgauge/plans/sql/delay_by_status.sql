-- uses: event_delays, daily_status
SELECT line, coalesce(effect, 'NORMAL') AS status,
       count(DISTINCT date) AS days, count(*) AS n,
       round(quantile_cont(arrival_delay_sec, 0.5), 1) AS delay_p50_sec,
       round(quantile_cont(arrival_delay_sec, 0.9), 1) AS delay_p90_sec,
       100 * count(*) FILTER (arrival_delay_sec > 240) / count(*) AS late_pct
FROM event_delays AS e JOIN daily_status AS s ON s.route_id = e.route_id AND date = service_date
WHERE line <> 'Red'
GROUP BY ALL
