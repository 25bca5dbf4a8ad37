-- The usable amenities, with their bounding boxes.
-- uses: amenity_points, polygons
SELECT amenity_id, if(a.layer = 'health', 'fqhc', a.layer) AS layer,
       details ->> CASE a.layer WHEN 'subway' THEN '$.station_name' WHEN 'school' THEN '$.school_name'
                                WHEN 'health' THEN '$.facility_name' ELSE '$.name' END AS name,
       if(latitude IS NULL, p.geometry_type, 'Point') AS geometry_type,
       coalesce(longitude, list_min([v[1] FOR v IN corners])) AS min_lon,
       coalesce(latitude, list_min([v[2] FOR v IN corners])) AS min_lat,
       coalesce(longitude, list_max([v[1] FOR v IN corners])) AS max_lon,
       coalesce(latitude, list_max([v[2] FOR v IN corners])) AS max_lat
FROM amenity_points a
LEFT JOIN (SELECT key, geometry_type, flatten(flatten(pieces)) AS corners FROM polygons WHERE layer = 'amenity') p
       ON p.key = amenity_id::VARCHAR AND a.layer <> 'library'
WHERE (a.layer IN ('subway', 'school', 'library', 'park', 'social_services')
       OR a.layer = 'health' AND json_extract(details, '$.section_330')::VARCHAR = 'true')
  AND min_lon >= -180 AND max_lon <= 180 AND min_lat >= -90 AND max_lat <= 90
