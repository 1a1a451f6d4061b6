SELECT * FROM stop_events WHERE stop_timestamp IS NOT NULL AND scheduled_arrival_time IS NOT NULL
