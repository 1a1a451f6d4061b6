-- uses: trip_time_estimates, observed_trip_times, dated_timetable
WITH planned AS (
    SELECT service_date, trip_id,
           min(stop_sequence) AS first_sequence, max(stop_sequence) AS last_sequence
    FROM dated_timetable
    GROUP BY ALL
), complete AS (
    FROM observed_trip_times
    JOIN planned USING (service_date, trip_id, first_sequence, last_sequence)
)
SELECT e.line, typical_trip_sec, p90_trip_sec,
       count(trip_id) AS complete_runs,
       round(quantile_cont(observed_sec, 0.5), 1) AS observed_p50_sec,
       round(quantile_cont(observed_sec, 0.9), 1) AS observed_p90_sec
FROM trip_time_estimates AS e
LEFT JOIN complete AS c ON c.line = e.line AND service_date BETWEEN as_of - 30 AND as_of
GROUP BY ALL
