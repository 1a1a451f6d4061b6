-- uses: daily_delay_trend
WITH lists AS (
    SELECT line, count(*) AS points,
           list(round(delay_p50_sec * 10)::BIGINT ORDER BY service_date) AS tenths
    FROM daily_delay_trend
    GROUP BY ALL
), deltas AS (
    SELECT line, points, points // 2 AS early, points - early AS late,
           CASE WHEN points >= 4 THEN
               (list_sum(tenths[early + 1:]) * early - list_sum(tenths[:early]) * late)
               / (early * late * 10)
           END AS delta_sec
    FROM lists
)
SELECT line, points, delta_sec,
       CASE WHEN abs(delta_sec) < 6 THEN 'flat'
            WHEN delta_sec > 0 THEN 'worse'
            WHEN delta_sec < 0 THEN 'better' END AS trend,
       abs(delta_sec) / 60 AS change_min
FROM deltas
