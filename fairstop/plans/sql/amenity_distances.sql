-- The distance from every located stop to every amenity.
-- uses: feed_stops, amenities, polygon_edges, stops_in_polygons
WITH segments AS (
    SELECT stop_id, key,
           radians(x1 - longitude) * cos(radians(latitude)) AS x, radians(y1 - latitude) AS y,
           radians(x2 - x1) * cos(radians(latitude)) AS dx, radians(y2 - y1) AS dy
    FROM feed_stops, polygon_edges WHERE located AND layer = 'amenity'
), to_outlines AS (
    SELECT stop_id, key, 6371008.8 * sqrt(min((x + t * dx) * (x + t * dx) + (y + t * dy) * (y + t * dy))) AS meters
    FROM (SELECT *, greatest(0, least(1, coalesce(-(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS t
          FROM segments)
    GROUP BY ALL
)
SELECT stop_id, amenity_id, layer,
       2 * 6371008.8 * asin(sqrt(pow(sin(radians(min_lat - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(min_lat)) * pow(sin(radians(min_lon - longitude) / 2), 2))) AS meters
FROM feed_stops, amenities WHERE located AND geometry_type = 'Point'
UNION ALL
SELECT stop_id, amenity_id, layer, if(covered, 0, meters)
FROM to_outlines
JOIN amenities ON key = amenity_id::VARCHAR AND geometry_type <> 'Point'
LEFT JOIN (SELECT stop_id, key, true AS covered FROM stops_in_polygons WHERE layer = 'amenity') USING (stop_id, key)
