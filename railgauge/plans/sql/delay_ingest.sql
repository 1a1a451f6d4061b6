-- uses: ingest_outcomes, hourly_delay_summary, schedule_footprint
WITH delays AS (
    SELECT service_date, 'ok' AS status, count(*) AS delay_rows, sum(n)::BIGINT AS observations
    FROM hourly_delay_summary
    GROUP BY service_date
), footprints AS (
    SELECT service_date, 'ok' AS status, count(*) AS footprint_rows
    FROM schedule_footprint
    GROUP BY service_date
)
SELECT service_date, status,
       if(status = 'error', NULL, last_modified) AS last_modified,
       coalesce(delay_rows, 0) AS delay_rows,
       coalesce(observations, 0) AS observations,
       coalesce(footprint_rows, 0) AS footprint_rows
FROM ingest_outcomes
LEFT JOIN delays USING (service_date, status)
LEFT JOIN footprints USING (service_date, status)
