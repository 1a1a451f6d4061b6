SELECT route_id,
       unnest(generate_series(DATE '2025-09-01', DATE '2026-09-05', INTERVAL 1 DAY))::DATE AS date
FROM unnest(['Red', 'Orange', 'Blue', 'Green-B', 'Green-C', 'Green-D', 'Green-E', 'Mattapan'])
    AS routes(route_id)
