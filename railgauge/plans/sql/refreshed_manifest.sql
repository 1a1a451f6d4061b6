-- uses: stale_dates, delay_ingest
WITH recorded AS (
    SELECT service_date, last_modified, status, observations, footprint_rows
    FROM delay_ingest SEMI JOIN stale_dates USING (service_date)
    WHERE status <> 'error'
)
FROM recorded
UNION ALL
SELECT service_date, last_modified, status, 0, 0
FROM ingest_manifest ANTI JOIN recorded USING (service_date)
