SELECT DISTINCT try_strptime(service_date::VARCHAR, '%Y%m%d')::DATE AS service_date,
       route_id, service_id, static_version_key
FROM service_calendar AS c
WHERE length(c.service_date::VARCHAR) = 8
  AND try_strptime(c.service_date::VARCHAR, '%Y%m%d') IS NOT NULL
