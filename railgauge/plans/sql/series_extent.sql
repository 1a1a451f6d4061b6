-- uses: direction_delay_series
SELECT line, min(service_date) AS first_date, max(service_date) AS last_date
FROM direction_delay_series
GROUP BY line
