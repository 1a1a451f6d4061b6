-- uses: direction_delay_series, robust_delay_bounds, line_status_ranges
SELECT s.*, upper_sec, effect, reason,
       count(DISTINCT s.line) OVER (PARTITION BY service_date) AS lines_spiking
FROM direction_delay_series AS s
JOIN robust_delay_bounds USING (line, direction_id)
LEFT JOIN line_status_ranges AS r ON r.line = s.line AND service_date BETWEEN start AND "end"
WHERE delay_p90_sec > upper_sec
