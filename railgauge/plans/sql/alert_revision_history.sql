-- uses: tracked_snapshots
WITH states AS (
    SELECT id, route_id, direction_id, start, stamp,
           first(effect ORDER BY header DESC NULLS LAST, effect DESC NULLS LAST) AS effect,
           max(header) AS header, max("end") AS "end", count(DISTINCT stop_id) AS n_stops
    FROM tracked_snapshots
    WHERE stamp IS NOT NULL
    GROUP BY id, route_id, direction_id, start, stamp
), kept AS (
    FROM states
    QUALIFY (effect, header, "end", n_stops) IS DISTINCT FROM lag((effect, header, "end", n_stops))
        OVER (PARTITION BY id, route_id, direction_id, start ORDER BY stamp)
)
SELECT id, route_id, direction_id, start,
       row_number() OVER history::INT AS revision,
       stamp AS valid_from,
       lead(stamp) OVER history AS valid_to,
       effect, header, "end", n_stops
FROM kept
WINDOW history AS (PARTITION BY id, route_id, direction_id, start ORDER BY stamp)
