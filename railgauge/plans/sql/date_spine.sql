-- uses: reported_lines
SELECT line, route_id, unnest(generate_series(first_date, as_of, INTERVAL 1 DAY))::DATE AS date
FROM reported_lines
