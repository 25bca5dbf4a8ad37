-- Served stops and routes within walking distance of each amenity.
-- uses: amenities, stop_amenity_pairs, stop_routes
SELECT amenity_id, layer, count(DISTINCT stop_id) AS stop_count, count(DISTINCT route_id) AS route_count,
       min(meters) AS nearest_meters
FROM amenities LEFT JOIN (SELECT * FROM stop_amenity_pairs JOIN stop_routes USING (stop_id)) USING (amenity_id, layer)
GROUP BY ALL
