-- uses: judged_alerts, daily_status
WITH pieces AS (
    SELECT route_id, date, greatest(start, date) AS since, least("end", date + 1) AS until
    FROM daily_status JOIN judged_alerts AS a USING (route_id)
    WHERE eligible AND a.effect IS NOT NULL AND start < date + 1 AND "end" > date
), steps AS (
    SELECT route_id, date, epoch_us(unnest([since, until])) AS moment, unnest([1, -1]) AS step
    FROM pieces
), depths AS (
    SELECT route_id, date, sum(step) OVER day AS depth, lead(moment) OVER day - moment AS micros
    FROM steps
    WINDOW day AS (PARTITION BY route_id, date ORDER BY moment)
), covered AS (
    SELECT route_id, date, sum(micros) AS micros FROM depths WHERE depth > 0 GROUP BY ALL
)
SELECT route_id, date_trunc('month', date)::DATE AS month,
       count(*) AS days,
       count(*) - count(effect) AS normal_days,
       coalesce(sum(micros) // 1000000, 0)::BIGINT AS disrupted_sec,
       100 * normal_days / days AS day_availability_pct,
       100 - 100 * disrupted_sec / (days * 86400) AS time_availability_pct
FROM daily_status LEFT JOIN covered USING (route_id, date)
GROUP BY route_id, month
