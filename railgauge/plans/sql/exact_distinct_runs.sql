SELECT stop_id, date_trunc('month', service_date)::DATE AS month, count(*) AS reports,
       count(DISTINCT (service_date, trip_id)) AS runs
FROM stop_events
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_timestamp IS NOT NULL
GROUP BY CUBE (stop_id, month)
