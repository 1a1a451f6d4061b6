-- uses: judged_events
SELECT service_date, line,
       count(*) FILTER (rostered) AS n_rostered,
       count(*) FILTER (NOT rostered) AS n_unrostered,
       count(DISTINCT trip_id) FILTER (NOT rostered) AS unrostered_trips,
       median(delay::BIGINT) FILTER (rostered) AS p50_rostered_sec,
       median(delay::BIGINT) AS p50_all_sec
FROM judged_events
WHERE NOT unbranched AND abs(delay) <= 3600 AND route_id IS NOT NULL AND direction_id IS NOT NULL
GROUP BY service_date, line
HAVING n_unrostered > 0
