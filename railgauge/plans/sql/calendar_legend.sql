-- uses: line_status_ranges
WITH kinds AS (
    SELECT DISTINCT line, effect, coalesce(nullif(label, ''), effect) AS label,
           coalesce(description, '') AS description
    FROM line_status_ranges LEFT JOIN effect_labels USING (effect)
)
SELECT *, row_number() OVER (PARTITION BY line ORDER BY lower(label), effect)::INT AS position
FROM kinds
