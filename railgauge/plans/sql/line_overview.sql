-- uses: overview_report
SELECT * EXCLUDE (as_of, trend_points) FROM overview_report
