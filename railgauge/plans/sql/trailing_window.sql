-- uses: drop_unbranched_history
SELECT * FROM drop_unbranched_history QUALIFY service_date >= max(service_date) OVER () - 30
