-- uses: judged_alerts, route_days
WITH policies AS (
    SELECT route_id, min_hours, unnest([1, 3, 5]) AS min_stops
    FROM (SELECT DISTINCT route_id, unnest([1, 6, 12, 24, 48]) AS min_hours FROM route_days)
), passing AS (
    FROM policies JOIN judged_alerts USING (route_id)
    WHERE effect_ok AND header_ok AND "end" >= start + to_hours(min_hours)
      AND (n_stops = 0 OR n_stops >= min_stops)
), winners AS (
    SELECT min_hours, min_stops, route_id, date, first(effect ORDER BY priority) AS effect
    FROM passing JOIN route_days USING (route_id)
    WHERE start < date + 1 AND "end" > date
    GROUP BY ALL
), alerts AS (
    SELECT min_hours, min_stops, route_id, count(*) AS passed FROM passing GROUP BY ALL
), days AS (
    SELECT min_hours, min_stops, route_id, count(effect) AS affected FROM winners GROUP BY ALL
)
SELECT min_hours, min_stops, route_id,
       coalesce(passed, 0) AS eligible_alerts,
       370 - coalesce(affected, 0) AS normal_days,
       round(100 * normal_days / 370, 1) AS availability_pct
FROM policies
LEFT JOIN alerts USING (min_hours, min_stops, route_id)
LEFT JOIN days USING (min_hours, min_stops, route_id)
