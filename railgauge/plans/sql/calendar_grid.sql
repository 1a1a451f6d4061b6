-- uses: direction_delay_series
WITH extents AS (
    SELECT line, min(service_date) AS first_date, max(service_date) AS last_date,
           first_date - dayofweek(first_date)::INT AS sunday
    FROM direction_delay_series
    GROUP BY line
), cells AS (
    SELECT *, unnest(generate_series(sunday, last_date, INTERVAL 1 DAY))::DATE AS date FROM extents
)
SELECT line, date, ((date - sunday) // 7)::INT AS week_index, dayofweek(date)::INT AS weekday,
       date >= first_date AS in_range
FROM cells
