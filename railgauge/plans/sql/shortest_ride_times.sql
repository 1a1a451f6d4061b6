-- uses: main_interchange
WITH RECURSIVE hops AS (
    SELECT DISTINCT static_version_key, lag(stop_id) OVER trip AS origin, stop_id AS target,
           arrival_time - lag(arrival_time) OVER trip AS sec
    FROM (SELECT DISTINCT * FROM stop_times WHERE arrival_time IS NOT NULL)
    WINDOW trip AS (PARTITION BY trip_id, static_version_key ORDER BY stop_sequence)
    QUALIFY sec >= 0
), best(static_version_key, stop_id, cost) USING KEY (static_version_key, stop_id) AS (
    SELECT DISTINCT static_version_key, stop_id, [0, 0]::BIGINT[]
    FROM stop_times JOIN main_interchange USING (stop_id)
    UNION ALL
    SELECT h.static_version_key, target, min([news.cost[1] + sec, news.cost[2] + 1]) AS offer
    FROM best AS news
    JOIN hops AS h ON h.static_version_key = news.static_version_key AND origin = news.stop_id
    LEFT JOIN recurring.best AS known
      ON known.static_version_key = h.static_version_key AND known.stop_id = target
    GROUP BY h.static_version_key, target, known.cost
    HAVING known.cost IS NULL OR offer < known.cost
)
SELECT static_version_key, stop_id, cost[1] AS ride_sec, cost[2]::INT AS legs FROM best
