-- uses: tracked_snapshots, alert_occurrences
WITH earlier AS (
    SELECT (id, route_id, direction_id, start) AS identity,
           (effect, cause, header, max("end") OVER occurrence,
            count(DISTINCT stop_id) OVER occurrence) AS content
    FROM tracked_snapshots
    WHERE stamp < TIMESTAMP '2026-06-01'
    WINDOW occurrence AS (PARTITION BY id, route_id, direction_id, start)
    QUALIFY row_number() OVER (
        occurrence ORDER BY stamp DESC, header DESC NULLS LAST, effect DESC NULLS LAST,
                            cause DESC NULLS LAST
    ) = 1
)
SELECT a.*,
       CASE WHEN identity IS NULL THEN 'inserted'
            WHEN content IS DISTINCT FROM (effect, cause, header, "end", n_stops) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM alert_occurrences AS a
LEFT JOIN earlier ON identity IS NOT DISTINCT FROM (id, route_id, direction_id, start)
