-- The nearest amenity of each layer within 2 km of each located stop.
-- uses: feed_stops, amenity_distances
SELECT stop_id, layer, amenity_id, meters
FROM (SELECT stop_id, unnest(['subway', 'school', 'fqhc', 'library', 'park', 'social_services']) AS layer
      FROM feed_stops WHERE located)
LEFT JOIN (SELECT * FROM amenity_distances WHERE meters <= 2000
           QUALIFY row_number() OVER (PARTITION BY stop_id, layer ORDER BY meters, amenity_id) = 1) USING (stop_id, layer)
