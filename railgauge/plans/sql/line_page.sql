-- uses: direction_delay_series, overview_report
WITH sides AS (
    SELECT line, direction_id, count(*) AS points,
           min(min(service_date)) OVER (PARTITION BY line) AS first_date,
           max(max(service_date)) OVER (PARTITION BY line) AS last_date
    FROM direction_delay_series
    GROUP BY line, direction_id
)
SELECT line, direction_id::VARCHAR AS direction,
       coalesce(nullif(label, ''), line) AS label,
       coalesce('Toward ' || nullif(if(direction_id, destination_true, destination_false), ''),
                'Direction ' || direction) AS direction_label,
       points, first_date, last_date, typical_trip_sec, availability_pct_last_year, n_observations
FROM sides LEFT JOIN line_labels USING (line) LEFT JOIN overview_report USING (line)
