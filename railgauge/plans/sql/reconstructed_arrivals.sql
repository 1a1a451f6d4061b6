-- uses: dated_timetable, event_delays
WITH calls AS (
    FROM dated_timetable
    WHERE scheduled_epoch IS NOT NULL
    QUALIFY static_version_key = max(static_version_key) OVER (PARTITION BY service_date, trip_id)
), observed AS (
    SELECT service_date, trip_id, stop_sequence, scheduled_epoch AS due,
           max(stop_timestamp) - scheduled_epoch AS delay
    FROM calls JOIN event_delays USING (service_date, trip_id, stop_sequence)
    GROUP BY service_date, trip_id, stop_sequence, scheduled_epoch
), estimated AS (
    SELECT c.*, b.delay AS before, a.delay AS after, a.due - b.due AS span,
           (a.delay - b.delay)::HUGEINT * least(greatest(scheduled_epoch - b.due, 0), span) AS gain,
           CASE WHEN b.stop_sequence = c.stop_sequence THEN 'observed'
                WHEN span IS NULL THEN 'carried' ELSE 'interpolated' END AS source
    FROM calls AS c
    ASOF LEFT JOIN observed AS b ON c.service_date = b.service_date AND c.trip_id = b.trip_id
        AND c.stop_sequence >= b.stop_sequence
    ASOF LEFT JOIN observed AS a ON c.service_date = a.service_date AND c.trip_id = a.trip_id
        AND c.stop_sequence <= a.stop_sequence
)
SELECT service_date, trip_id, stop_sequence, line, stop_id, source,
       (coalesce(before, after)
           + if(span > 0, (gain - (gain % span + span) % span) // span, 0))::BIGINT AS delay_sec,
       scheduled_epoch + delay_sec AS arrival_epoch
FROM estimated
WHERE coalesce(before, after) IS NOT NULL
