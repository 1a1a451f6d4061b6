-- uses: calendar_grid, line_status_ranges
SELECT g.*, effect, reason
FROM calendar_grid AS g
LEFT JOIN line_status_ranges AS r ON r.line = g.line AND date BETWEEN start AND "end"
