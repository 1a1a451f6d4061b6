-- uses: alert_occurrences
-- Every occurrence with its eligibility tests, and its priority when alerts compete for a day.
WITH tested AS (
    SELECT *,
           coalesce(effect NOT IN ('ACCESSIBILITY_ISSUE', 'ADDITIONAL_SERVICE'), true) AS effect_ok,
           coalesce("end" >= start + INTERVAL 12 HOUR, false) AS duration_ok,
           n_stops NOT IN (1, 2) AS scope_ok,
           header IS NULL OR NOT regexp_matches(header, 'parking|garage', 'i') OR regexp_matches(
               header[:50], 'Orange Line|Red Line|Blue Line|Green Line|Mattapan', 'i'
           ) AS header_ok,
           list_position(
               ['NO_SERVICE', 'REDUCED_SERVICE', 'SIGNIFICANT_DELAYS', 'MODIFIED_SERVICE', 'DETOUR',
                'STOP_MOVED', 'OTHER_EFFECT', 'UNKNOWN_EFFECT'], effect
           ) AS place,
           epoch_us("end") - epoch_us(start) AS micros
    FROM alert_occurrences
)
SELECT *,
       effect_ok AND duration_ok AND scope_ok AND header_ok AS eligible,
       row_number() OVER (
           ORDER BY place NULLS LAST, if(place IS NULL, 0, micros) DESC, start, id,
                    direction_id NULLS FIRST, route_id
       ) AS priority
FROM tested
