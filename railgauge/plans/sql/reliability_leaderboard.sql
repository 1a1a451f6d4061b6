-- uses: overview_report
WITH keyed AS (
    SELECT *, coalesce(nullif(label, ''), line) AS name,
           unnest(['availability', 'p90_trip', 'typical_trip', 'label']) AS sort_key,
           unnest([availability_pct_last_year, coalesce(p90_trip_sec, delay_p90_sec),
                   coalesce(typical_trip_sec, delay_p50_sec), NULL]) AS value,
           unnest([NULL, NULL, NULL, lower(name)]) AS text
    FROM overview_report LEFT JOIN line_labels USING (line)
), ranked AS (
    SELECT *, true AS ascending,
           row_number() OVER (PARTITION BY sort_key ORDER BY value, text, line) AS rank
    FROM keyed
    UNION ALL
    SELECT *, false, row_number() OVER (PARTITION BY sort_key ORDER BY value DESC, text DESC, line)
    FROM keyed
)
SELECT sort_key, ascending, line, rank::INT AS rank, name AS label, value,
       ascending = (sort_key IN ('availability', 'label')) AS default_order,
       classifiable_days_last_year - normal_days_last_year AS affected_days
FROM ranked
