-- The borough that has each feed stop strictly inside.
-- uses: feed_stops, stops_in_polygons
SELECT stop_id, feature_id, boroname AS borough
FROM feed_stops
LEFT JOIN (SELECT stop_id, min(try_cast(key AS BIGINT)) AS feature_id FROM stops_in_polygons
           WHERE layer = 'borough' AND NOT on_outline GROUP BY ALL) USING (stop_id)
LEFT JOIN borough_shapes USING (feature_id)
