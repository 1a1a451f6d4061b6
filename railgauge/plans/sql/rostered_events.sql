-- uses: complete_events, scheduled_roster
SELECT * FROM complete_events SEMI JOIN scheduled_roster USING (service_date, trip_id)
