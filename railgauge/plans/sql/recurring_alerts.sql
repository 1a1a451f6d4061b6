-- uses: judged_alerts
WITH steps AS (
    SELECT *, epoch_us(unnest([start, "end"])) AS moment, unnest([1, -1]) AS step
    FROM judged_alerts
    WHERE micros > 0
), depths AS (
    SELECT *, sum(step) OVER alert AS depth, lead(moment) OVER alert - moment AS until_next
    FROM steps
    WINDOW alert AS (PARTITION BY id, route_id, direction_id ORDER BY moment)
)
SELECT id, route_id, direction_id,
       count(*) // 2 AS occurrences,
       min(start) AS first_start,
       max("end") AS last_end,
       (max(moment) - min(moment)) / 3600000000 AS span_hours,
       sum(until_next) FILTER (depth > 0) / 3600000000 AS active_hours,
       max(micros) / 3600000000 AS longest_hours
FROM depths
GROUP BY id, route_id, direction_id
HAVING occurrences >= 2
