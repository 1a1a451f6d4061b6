-- uses: direction_delay_series, line_status_ranges
WITH heads AS (
    SELECT line, first(route_id ORDER BY direction_id, service_date, route_id) AS route_id
    FROM direction_delay_series
    GROUP BY line
), entries AS (
    SELECT line, direction_id::VARCHAR AS section,
           row_number() OVER (PARTITION BY line, direction_id ORDER BY service_date, route_id)
               AS nth,
           service_date, delay_p50_sec, delay_p90_sec
    FROM direction_delay_series
    UNION ALL BY NAME
    SELECT *, 'status' AS section, row_number() OVER (PARTITION BY line ORDER BY start) AS nth
    FROM line_status_ranges
)
SELECT line, route_id, section, nth::INT AS position, service_date, delay_p50_sec, delay_p90_sec,
       start, "end", days, effect, reason
FROM heads JOIN entries USING (line)
