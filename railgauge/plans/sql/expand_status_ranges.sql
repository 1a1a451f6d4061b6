-- uses: line_status_ranges
SELECT line, unnest(generate_series(start, "end", INTERVAL 1 DAY))::DATE AS date, effect, reason
FROM line_status_ranges
