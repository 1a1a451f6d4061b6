-- uses: eligible_alerts, date_spine
SELECT date, id, route_id, direction_id, start, "end", effect
FROM eligible_alerts JOIN (SELECT DISTINCT date FROM date_spine) ON start < date + 1 AND "end" > date
