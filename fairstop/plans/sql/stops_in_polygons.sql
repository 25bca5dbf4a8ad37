-- Each located stop with the polygons that cover it, by counting the edges east of it.
-- uses: feed_stops, polygon_edges
SELECT stop_id, layer, key, bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_outline
FROM (SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
      FROM feed_stops JOIN polygon_edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
      WHERE located)
GROUP BY stop_id, layer, key
HAVING on_outline OR count(*) FILTER ((y1 > latitude) <> (y2 > latitude) AND side * (y2 - y1) > 0) % 2 = 1
