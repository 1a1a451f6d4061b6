-- uses: line_days
WITH changes AS (
    SELECT *, effect IS DISTINCT FROM lag(effect) OVER (PARTITION BY line ORDER BY date) AS turns
    FROM line_days
), runs AS (
    SELECT *, count_if(turns) OVER (PARTITION BY line ORDER BY date) AS run FROM changes
)
SELECT line,
       min(date) FILTER (date > as_of - 365) AS start,
       max(date) AS "end",
       count_if(date > as_of - 365)::INT AS days,
       effect,
       first(reason ORDER BY length(reason) DESC NULLS LAST, date) AS reason
FROM runs
WHERE effect IS NOT NULL
GROUP BY line, effect, run
HAVING days > 0
