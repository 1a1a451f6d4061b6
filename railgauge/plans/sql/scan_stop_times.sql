SELECT * FROM stop_times SEMI JOIN service_calendar USING (static_version_key)
