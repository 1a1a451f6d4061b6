-- uses: date_spine, claimed_days
-- The status of every reported line on every date of the history.
SELECT line, date, max(date) OVER () AS as_of, effect, reason
FROM date_spine LEFT JOIN claimed_days USING (route_id, date)
