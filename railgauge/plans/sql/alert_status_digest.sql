-- uses: route_days, status_ranges
SELECT route_id,
       count(start) OVER (PARTITION BY route_id ORDER BY start)::INT AS position,
       count(start) OVER (PARTITION BY route_id) AS period_count,
       start, "end", days, effect,
       CASE WHEN start IS NOT NULL THEN coalesce(reason[:90], '') END AS reason
FROM (SELECT DISTINCT route_id FROM route_days) LEFT JOIN status_ranges USING (route_id)
QUALIFY position <= 15
