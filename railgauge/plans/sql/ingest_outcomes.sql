-- uses: service_days
-- How each indexed date would end if it were ingested.
WITH files AS (
    SELECT service_date,
           bool_or(stop_timestamp IS NOT NULL AND scheduled_arrival_time IS NOT NULL)
               AS has_arrivals
    FROM stop_events
    GROUP BY ALL
), scheduled AS (
    SELECT service_date
    FROM service_days JOIN trips USING (route_id, service_id, static_version_key)
)
SELECT service_date, last_modified,
       CASE WHEN file_url IS NULL THEN 'error'
            WHEN has_arrivals IS NULL THEN 'empty'
            WHEN has_arrivals AND service_date NOT IN (FROM scheduled) THEN 'error'
            ELSE 'ok' END AS status
FROM source_index LEFT JOIN files USING (service_date)
