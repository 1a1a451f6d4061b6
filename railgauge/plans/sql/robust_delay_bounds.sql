-- uses: masked_delay_series
WITH pooled AS (
    SELECT line, direction_id,
           unnest([delay_p50_sec, delay_p90_sec])::DECIMAL(12, 1) AS value
    FROM masked_delay_series
), sorted AS (
    SELECT line, direction_id, count(value) AS n_values,
           list(value ORDER BY value NULLS LAST) AS in_order
    FROM pooled
    GROUP BY ALL
), padded AS (
    SELECT *,
           in_order[1 + 2 * (n_values - 1) // 100] AS low,
           in_order[1 + 98 * (n_values - 1) // 100] AS high,
           CASE WHEN n_values >= 5 THEN if(low = high, 60, (high - low) * 0.12) END AS pad
    FROM sorted
)
SELECT line, direction_id, n_values,
       floor(low - pad)::BIGINT AS lower_sec,
       ceil(high + pad)::BIGINT AS upper_sec,
       if(lower_sec > 0, 0, lower_sec) AS lower_with_zero,
       if(upper_sec < 0, 0, upper_sec) AS upper_with_zero
FROM padded
