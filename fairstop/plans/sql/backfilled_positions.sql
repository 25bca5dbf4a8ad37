-- The earliest landed position of each sighting that the history lacks.
-- uses: collected_positions, observations
SELECT * EXCLUDE (slot)
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, collected_at) AS slot FROM collected_positions)
ANTI JOIN observations USING (route_id, vehicle_id, slot)
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route_id, vehicle_id, slot ORDER BY collected_at, response_id, activity_index) = 1
