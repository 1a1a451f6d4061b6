-- uses: event_delays
WITH reports AS (
    SELECT *, (trip_id, stop_sequence) AS visit, stop_sequence IS NOT NULL AS sequenced,
           stop_timestamp - min(stop_timestamp) OVER (PARTITION BY service_date, line, visit) AS lag
    FROM event_delays
)
SELECT service_date, line,
       count(*) AS arrivals,
       count(DISTINCT visit) FILTER (sequenced) AS calls,
       count(*) FILTER (sequenced) - calls AS extra_reports,
       count(*) FILTER (NOT sequenced) AS unsequenced_reports,
       count(DISTINCT visit) FILTER (sequenced AND lag > 0) AS conflicting_calls,
       max(lag) FILTER (sequenced) AS max_conflict_sec
FROM reports
GROUP BY service_date, line
