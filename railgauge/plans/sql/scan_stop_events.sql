SELECT *
FROM stop_events
WHERE service_date IN (SELECT service_date FROM source_index WHERE file_url IS NOT NULL)
