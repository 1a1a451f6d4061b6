-- uses: overview_report
WITH figures AS (
    SELECT line, unnest(['typical', 'p90']) AS kind,
           unnest([typical_trip_sec, p90_trip_sec]) AS trip,
           unnest([delay_p50_sec, delay_p90_sec]) AS delay
    FROM overview_report
), shown AS (
    SELECT line, kind,
           (round(abs(delay) * 10)::BIGINT + 30) // 60 AS tenths,
           printf('%s%d.%d min', if(delay < 0, '-', '+'), tenths // 10, tenths % 10) AS delay_text,
           coalesce(round(trip / 60)::BIGINT || ' min', delay_text) AS trip_text,
           CASE WHEN delay <= 60 THEN 'good' WHEN delay <= 240 THEN 'warn' ELSE 'bad' END AS tone
    FROM figures
)
SELECT line, coalesce(nullif(label, ''), line) AS label,
       t.trip_text AS typical_trip, t.delay_text AS typical_delay, t.tone AS typical_tone,
       p.trip_text AS p90_trip, p.delay_text AS p90_delay, p.tone AS p90_tone,
       printf('%.1f%%', availability_pct_last_year) AS availability,
       CASE WHEN availability_pct_last_year >= 50 THEN 'good'
            WHEN availability_pct_last_year >= 20 THEN 'warn'
            ELSE 'bad' END AS availability_tone,
       format('{:,}', n_observations) AS observations
FROM overview_report
LEFT JOIN line_labels USING (line)
JOIN (FROM shown WHERE kind = 'typical') AS t USING (line)
JOIN (FROM shown WHERE kind = 'p90') AS p USING (line)
