-- uses: delay_history
SELECT DISTINCT line, if(line IN ('Red-A', 'Red-B'), 'Red', line) AS route_id, first_date, as_of
FROM delay_history
