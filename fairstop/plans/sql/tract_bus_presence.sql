-- Positions, buses, routes and slots per tract.
-- uses: observations, positions_in_polygons
SELECT tract_id, count(DISTINCT position_id) AS position_count, count(DISTINCT vehicle_id) AS vehicle_count,
       count(DISTINCT route_id) AS route_count, count(DISTINCT slot) AS slots_served
FROM acs_tracts
LEFT JOIN (SELECT position_id, min(key) AS tract_id FROM positions_in_polygons WHERE layer = 'tract' GROUP BY ALL)
     USING (tract_id)
LEFT JOIN observations USING (position_id)
GROUP BY tract_id
