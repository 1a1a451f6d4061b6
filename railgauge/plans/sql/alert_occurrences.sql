-- uses: tracked_snapshots
SELECT id, route_id, direction_id, effect, cause, header, start,
       max("end") OVER occurrence AS "end",
       count(DISTINCT stop_id) OVER occurrence AS n_stops
FROM tracked_snapshots
WINDOW occurrence AS (PARTITION BY id, route_id, direction_id, start)
QUALIFY row_number() OVER (
    occurrence ORDER BY stamp DESC NULLS FIRST, header DESC NULLS LAST, effect DESC NULLS LAST,
                        cause DESC NULLS LAST
) = 1
