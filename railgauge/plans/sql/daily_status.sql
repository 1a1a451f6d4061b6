-- uses: route_days, claimed_days
SELECT route_id, date, effect, reason
FROM route_days LEFT JOIN claimed_days USING (route_id, date)
