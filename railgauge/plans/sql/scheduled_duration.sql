-- uses: delay_history, scheduled_trip_spans
WITH medians AS (
    SELECT line, service_date, quantile_cont(span_sec, 0.5) AS median
    FROM scheduled_trip_spans
    WHERE span_sec IS NOT NULL
      AND (SELECT max(as_of) FROM delay_history) - service_date BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT line, max(median) AS scheduled_duration_sec, count(*) AS days_sampled
FROM medians
GROUP BY ALL
