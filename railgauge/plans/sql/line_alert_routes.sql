-- uses: reported_lines
SELECT line, route_id FROM reported_lines
