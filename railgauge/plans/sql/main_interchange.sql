SELECT stop_id
FROM (SELECT DISTINCT * FROM stop_times)
GROUP BY stop_id
ORDER BY count(*) DESC, stop_id
LIMIT 1
