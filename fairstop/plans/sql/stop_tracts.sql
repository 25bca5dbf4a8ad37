-- The tract of each feed stop, and its food access.
-- uses: feed_stops, stops_in_polygons
SELECT stop_id, tract_id, food_access_score
FROM feed_stops
LEFT JOIN (SELECT stop_id, min(key) AS tract_id FROM stops_in_polygons WHERE layer = 'tract' GROUP BY ALL) USING (stop_id)
LEFT JOIN food_atlas USING (tract_id)
