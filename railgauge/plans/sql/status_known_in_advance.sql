-- uses: tracked_snapshots, judged_alerts, daily_status
WITH editions AS (
    SELECT d.route_id, date, a.id, a.direction_id, a.start, s.effect, s.header,
           max(s."end") OVER edition AS until,
           count(DISTINCT stop_id) OVER edition AS stops
    FROM daily_status AS d
    JOIN judged_alerts AS a
      ON a.route_id = d.route_id AND duration_ok AND a.start < date + 1 AND a."end" > date
    JOIN tracked_snapshots AS s
      ON s.id = a.id AND s.route_id = a.route_id AND s.start = a.start
     AND s.direction_id IS NOT DISTINCT FROM a.direction_id AND stamp < date
    WINDOW edition AS (PARTITION BY date, a.id, a.route_id, a.direction_id, a.start)
    QUALIFY row_number() OVER (
        edition ORDER BY stamp DESC, s.header DESC NULLS LAST, s.effect DESC NULLS LAST
    ) = 1
), contenders AS (
    SELECT *, list_position(
        ['NO_SERVICE', 'REDUCED_SERVICE', 'SIGNIFICANT_DELAYS', 'MODIFIED_SERVICE', 'DETOUR',
         'STOP_MOVED', 'OTHER_EFFECT', 'UNKNOWN_EFFECT'], effect
    ) AS place
    FROM editions
    WHERE until > date AND until >= start + INTERVAL 12 HOUR AND stops NOT IN (1, 2)
      AND coalesce(effect NOT IN ('ACCESSIBILITY_ISSUE', 'ADDITIONAL_SERVICE'), true)
      AND (header IS NULL OR NOT regexp_matches(header, 'parking|garage', 'i') OR regexp_matches(
          header[:50], 'Orange Line|Red Line|Blue Line|Green Line|Mattapan', 'i'
      ))
), known AS (
    SELECT route_id, date, effect AS known_effect
    FROM contenders
    QUALIFY row_number() OVER (
        PARTITION BY route_id, date
        ORDER BY place NULLS LAST, if(place IS NULL, 0, epoch_us(until) - epoch_us(start)) DESC,
                 start, id, direction_id NULLS FIRST
    ) = 1
)
SELECT route_id, date, known_effect, effect AS final_effect,
       CASE WHEN known_effect IS NULL AND effect IS NULL THEN 'normal'
            WHEN known_effect IS NULL THEN 'unannounced'
            WHEN effect IS NULL THEN 'withdrawn'
            WHEN known_effect = effect THEN 'announced'
            ELSE 'changed' END AS outcome
FROM daily_status LEFT JOIN known USING (route_id, date)
