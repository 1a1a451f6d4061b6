-- uses: alert_occurrences
SELECT effect, count(*) AS occurrences,
       row_number() OVER (ORDER BY count(*) DESC, effect)::INT AS position
FROM alert_occurrences
WHERE effect IS NOT NULL
GROUP BY effect
