-- uses: judged_alerts, alert_stops
WITH RECURSIVE ties AS (
    SELECT priority, start, "end", 'stop ' || stop_id AS tie FROM alert_stops WHERE eligible
    UNION ALL
    SELECT priority, start, "end", 'id ' || id FROM judged_alerts WHERE eligible
), links AS (
    SELECT DISTINCT a.priority AS one, b.priority AS other
    FROM ties AS a JOIN ties AS b ON a.tie = b.tie AND a.start < b."end" AND b.start < a."end"
), lowest(priority, cluster) USING KEY (priority) AS (
    SELECT priority, priority FROM judged_alerts WHERE eligible
    UNION ALL
    SELECT other, min(news.cluster)
    FROM lowest AS news
    JOIN links ON one = news.priority
    JOIN recurring.lowest AS known ON known.priority = other
    WHERE news.cluster < known.cluster
    GROUP BY other
)
SELECT id, route_id, direction_id, start,
       min(id) OVER members AS cluster_alert_id,
       min(start) OVER members AS cluster_start,
       max("end") OVER members AS cluster_end,
       count(*) OVER members AS cluster_size,
       count(DISTINCT route_id) OVER members AS cluster_routes
FROM judged_alerts JOIN lowest USING (priority)
WINDOW members AS (PARTITION BY cluster)
