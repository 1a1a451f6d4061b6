-- uses: event_delays
SELECT *, timezone('America/New_York', to_timestamp(stop_timestamp)) AS arrived
FROM event_delays
