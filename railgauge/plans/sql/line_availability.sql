-- uses: line_days
SELECT line,
       count(*) AS classifiable_days,
       count(*) - count(effect) AS normal_days,
       count(effect) AS affected_days,
       round_even(1000 * normal_days / classifiable_days, 0) / 10 AS availability_pct
FROM line_days
WHERE date > as_of - 365
GROUP BY line
