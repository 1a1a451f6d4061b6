-- uses: trip_time_estimates
SELECT line, delay_p50_sec, delay_p90_sec, n_observations FROM trip_time_estimates
