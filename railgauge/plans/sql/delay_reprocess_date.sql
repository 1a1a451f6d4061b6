-- uses: ingest_outcomes, hourly_delay_summary
SELECT s.*
FROM hourly_delay_summary AS s JOIN ingest_outcomes USING (service_date)
WHERE service_date = DATE '2026-08-18' AND status = 'ok'
