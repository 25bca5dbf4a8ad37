-- The served stops with their point and study-area borough.
-- uses: served_stops, stops_in_polygons, polygons
SELECT stop_id, nullif(stop_name, '') AS stop_name,
       CASE WHEN stop_id IN (SELECT stop_id FROM stops_in_polygons JOIN polygons USING (layer, key)
                             WHERE layer = 'borough' AND name = 'Queens' AND NOT on_outline)
            THEN 'Queens' END AS borough,
       latitude, longitude, CASE WHEN located THEN {'lon': longitude, 'lat': latitude} END AS geometry
FROM served_stops
