-- uses: event_delays
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        FROM event_delays
        WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL AND line <> 'Red'
        QUALIFY row_number() OVER (
            PARTITION BY service_date, trip_id, line, direction_id, stop_sequence
            ORDER BY stop_timestamp DESC, arrival_delay_sec DESC, stop_id DESC, route_id DESC
        ) = 1
    )
), neighbours AS (
    SELECT *,
           lag({'time': stop_timestamp, 'delay': arrival_delay_sec, 'id': id}) OVER (
               PARTITION BY service_date, trip_id, line, direction_id ORDER BY stop_sequence
           ) AS previous,
           max({'time': stop_timestamp, 'delay': arrival_delay_sec, 'trip': trip_id, 'line': line,
                'sequence': stop_sequence, 'id': id}) OVER (
               PARTITION BY service_date, route_id, direction_id, stop_id ORDER BY stop_timestamp
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS ahead
    FROM arrivals
), late AS MATERIALIZED (
    SELECT *, CASE
        WHEN previous.delay > 240 AND previous.time < stop_timestamp THEN previous.id
        WHEN ahead.delay > 240 AND stop_timestamp - ahead.time <= 900 THEN ahead.id END AS cause
    FROM neighbours
    WHERE arrival_delay_sec > 240
), traced(id, origin) AS (
    SELECT id, id FROM late WHERE cause IS NULL
    UNION ALL
    SELECT late.id, origin FROM traced JOIN late ON late.cause = traced.id
), totals AS (
    SELECT origin, count(*) AS arrivals, count(DISTINCT (trip_id, line)) AS runs,
           sum(arrival_delay_sec)::BIGINT AS total_delay_sec, max(stop_timestamp) AS last_timestamp
    FROM traced JOIN late USING (id)
    GROUP BY origin
)
SELECT service_date, trip_id, line, direction_id, stop_sequence, stop_id, stop_timestamp,
       totals.* EXCLUDE (origin)
FROM totals JOIN late ON id = origin
