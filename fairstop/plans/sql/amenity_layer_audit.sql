-- Records, points, recent records and reached neighbourhoods per source list.
-- uses: amenity_points, polygon_edges
WITH covering AS (
    SELECT amenity_id, key
    FROM (SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
          FROM amenity_points JOIN polygon_edges e ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
          WHERE e.layer = 'nta')
    GROUP BY ALL
    HAVING bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > latitude) <> (y2 > latitude) AND side * (y2 - y1) > 0) % 2 = 1
)
SELECT layer, count(DISTINCT amenity_id) AS record_count,
       count(DISTINCT amenity_id) FILTER (latitude IS NOT NULL) AS point_records,
       count(DISTINCT amenity_id) FILTER (updated_on >= DATE '2024-03-12') AS recent_records,
       count(DISTINCT key) AS covered_ntas
FROM amenity_points LEFT JOIN covering USING (amenity_id)
GROUP BY layer
