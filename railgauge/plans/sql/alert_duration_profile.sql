-- uses: judged_alerts
WITH banded AS (
    SELECT effect, micros / 3600000000 AS hours,
           CASE WHEN hours IS NULL THEN 'open'
                WHEN hours <= 0 THEN 'invalid'
                WHEN hours < 2 THEN 'under_2h'
                WHEN hours < 6 THEN '2h_6h'
                WHEN hours < 12 THEN '6h_12h'
                WHEN hours < 48 THEN '12h_48h'
                ELSE '48h_plus' END AS band
    FROM judged_alerts
)
SELECT effect, band, count(*) AS occurrences,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY effect) AS share_pct
FROM banded
GROUP BY effect, band
