-- uses: trip_time_estimates, line_availability, daily_delay_trend
SELECT e.*,
       availability_pct AS availability_pct_last_year,
       normal_days AS normal_days_last_year,
       classifiable_days AS classifiable_days_last_year,
       (SELECT count(*) FROM daily_delay_trend AS t WHERE t.line = e.line)::INT AS trend_points
FROM trip_time_estimates AS e JOIN line_availability USING (line)
