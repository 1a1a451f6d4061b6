SELECT id, effect, cause,
       header_text_translation_text AS header,
       active_period_start_datetime AS start,
       active_period_end_datetime AS "end",
       informed_entity_route_id AS route_id,
       informed_entity_direction_id AS direction_id,
       informed_entity_stop_id AS stop_id,
       last_modified_datetime AS stamp
FROM alert_snapshots
WHERE route_id IN ('Red', 'Orange', 'Blue', 'Green-B', 'Green-C', 'Green-D', 'Green-E', 'Mattapan')
  AND start >= TIMESTAMP '2023-01-01'
