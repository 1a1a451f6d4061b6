-- uses: dated_timetable, main_interchange
WITH RECURSIVE rides AS (
    SELECT DISTINCT service_date, a.stop_id AS origin, a.arrival_time AS boards,
           b.stop_id AS target, b.arrival_time AS alights
    FROM dated_timetable AS a
    JOIN dated_timetable AS b USING (service_date, trip_id, static_version_key)
    WHERE b.stop_sequence > a.stop_sequence AND b.arrival_time >= a.arrival_time
), best(service_date, stop_id, earliest_arrival) USING KEY (service_date, stop_id) AS (
    SELECT DISTINCT service_date, (FROM main_interchange), 28800::BIGINT FROM rides
    UNION ALL
    SELECT r.service_date, target, min(alights)
    FROM best AS news
    JOIN rides AS r
      ON r.service_date = news.service_date AND origin = news.stop_id
     AND boards >= news.earliest_arrival
    LEFT JOIN recurring.best AS known
      ON known.service_date = r.service_date AND known.stop_id = target
    WHERE known.earliest_arrival IS NULL OR alights < known.earliest_arrival
    GROUP BY r.service_date, target
)
SELECT *, earliest_arrival - 28800 AS travel_sec
FROM best ANTI JOIN main_interchange USING (stop_id)
