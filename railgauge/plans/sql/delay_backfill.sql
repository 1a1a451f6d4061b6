-- uses: stale_dates, ingest_outcomes, hourly_delay_summary
WITH chosen AS (
    SELECT service_date FROM stale_dates
    WHERE service_date >= DATE '2026-01-01'
    ORDER BY service_date
    LIMIT 10
)
SELECT s.*
FROM hourly_delay_summary AS s
JOIN chosen USING (service_date)
JOIN ingest_outcomes USING (service_date)
WHERE status = 'ok'
