-- uses: dated_timetable
WITH visits AS (
    SELECT DISTINCT service_date, line, trip_id, stop_sequence,
           EXISTS (
               FROM stop_events AS e
               WHERE e.service_date = t.service_date AND e.trip_id = t.trip_id
                 AND e.stop_sequence = t.stop_sequence AND stop_timestamp IS NOT NULL
           ) AS observed
    FROM dated_timetable AS t
    WHERE service_date IN (SELECT service_date FROM stop_events)
)
SELECT service_date, line,
       count(*) AS scheduled_visits,
       count(*) FILTER (observed) AS observed_visits,
       count(DISTINCT trip_id) AS scheduled_trips,
       scheduled_trips - count(DISTINCT trip_id) FILTER (observed) AS unseen_trips,
       100 * observed_visits / scheduled_visits AS delivery_pct
FROM visits
GROUP BY service_date, line
