-- uses: hourly_delay_summary
-- The reported lines' summaries, with each percentile as whole tenths times n.
SELECT *,
       round(delay_p50_sec * 10)::BIGINT * n AS w50,
       round(delay_p90_sec * 10)::BIGINT * n AS w90,
       min(service_date) OVER () AS first_date,
       max(service_date) OVER () AS as_of
FROM hourly_delay_summary
WHERE line <> 'Red'
