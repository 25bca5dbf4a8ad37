-- The pieces of every boundary and amenity; null if its geometry is no readable polygon.
SELECT layer, key, name, document ->> '$.type' AS geometry_type,
       CASE document ->> '$.type'
            WHEN 'Polygon' THEN [try_cast(json_extract(document, '$.coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(json_extract(document, '$.coordinates') AS DOUBLE[][][][]) END AS pieces
FROM (
    SELECT *, CASE WHEN json_valid(geometry) THEN geometry END AS document
    FROM (SELECT 'borough' AS layer, feature_id::VARCHAR AS key, boroname AS name, geometry FROM borough_shapes
          UNION ALL SELECT 'nta', nta_code, nta_name, geometry FROM nta_shapes
          UNION ALL SELECT 'tract', tract_id, NULL, geometry FROM acs_tracts
          UNION ALL SELECT DISTINCT 'amenity', amenity_id::VARCHAR, NULL, geometry FROM amenity_records)
)
