-- Stops and amenities within walking distance of each other.
-- uses: amenity_distances
SELECT * FROM amenity_distances WHERE meters <= 400
