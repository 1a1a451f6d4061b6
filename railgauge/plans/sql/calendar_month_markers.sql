-- uses: calendar_grid
SELECT line, week_index, strftime(min(date), '%b') AS label
FROM calendar_grid
WHERE in_range
GROUP BY line, week_index
QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY line ORDER BY week_index)
