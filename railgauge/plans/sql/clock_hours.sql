-- Every New York wall-clock hour with its distance from UTC, by the rule in force since 2007.
WITH years AS (
    SELECT make_date(y, 3, 8) AS march, make_date(y, 11, 1) AS november, y
    FROM range(2007, 2040) AS t(y)
), changes AS (
    SELECT y,
           march + ((7 - dayofweek(march)) % 7)::INT + INTERVAL 2 HOUR AS skipped,
           november + ((7 - dayofweek(november)) % 7)::INT + INTERVAL 1 HOUR AS repeated,
           unnest(range(make_timestamp(y, 1, 1, 0, 0, 0), make_timestamp(y + 1, 1, 1, 0, 0, 0),
                        INTERVAL 1 HOUR)) AS wall
    FROM years
)
SELECT epoch(wall)::BIGINT // 3600 AS wall_hour,
       wall = skipped AS is_skipped,
       wall = repeated AS is_repeated,
       CASE WHEN wall = repeated THEN NULL
            WHEN wall > skipped AND wall < repeated THEN 4 * 3600
            ELSE 5 * 3600 END AS behind_utc
FROM changes
