-- uses: scheduled_roster
SELECT line, service_date, trip_id,
       min(arrival_time) AS first_arrival,
       max(arrival_time) AS last_arrival,
       max(arrival_time) - min(arrival_time) AS span_sec
FROM scheduled_roster JOIN stop_times USING (trip_id, static_version_key)
GROUP BY ALL
