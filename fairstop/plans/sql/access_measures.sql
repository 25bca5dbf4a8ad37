-- Nearby amenities by layer, and food access, of each served stop.
-- uses: served_stops, stop_amenity_pairs, stop_tracts
SELECT stop_id,
       if(located, count(*) FILTER (layer = 'subway'), NULL) AS subway_count,
       if(located, count(*) FILTER (layer = 'school'), NULL) AS school_count,
       if(located, count(*) FILTER (layer = 'fqhc'), NULL) AS fqhc_count,
       if(located, count(*) FILTER (layer = 'library'), NULL) AS library_count,
       if(located, count(*) FILTER (layer = 'park'), NULL) AS park_count,
       if(located, count(*) FILTER (layer = 'social_services'), NULL) AS social_services_count,
       food_access_score
FROM served_stops JOIN stop_tracts USING (stop_id) LEFT JOIN stop_amenity_pairs USING (stop_id)
GROUP BY stop_id, located, food_access_score
