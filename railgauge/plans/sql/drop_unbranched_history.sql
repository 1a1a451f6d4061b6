-- uses: hourly_delay_summary
SELECT * FROM hourly_delay_summary WHERE line <> 'Red'
