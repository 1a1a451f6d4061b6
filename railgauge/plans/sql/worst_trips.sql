-- uses: observed_trip_times, claimed_days
SELECT line, date_trunc('month', service_date)::DATE AS month,
       row_number() OVER (
           PARTITION BY line, month ORDER BY end_delay_sec DESC, service_date, trip_id, direction_id
       )::INT AS rank,
       service_date, trip_id, direction_id, start_delay_sec, end_delay_sec, effect
FROM observed_trip_times
LEFT JOIN claimed_days
  ON date = service_date AND route_id = if(line IN ('Red-A', 'Red-B'), 'Red', line)
WHERE line <> 'Red'
QUALIFY rank <= 10
