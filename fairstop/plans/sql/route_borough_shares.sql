-- Each route's positions by borough.
-- uses: observations, positions_in_polygons
SELECT *, position_count / sum(position_count) OVER (PARTITION BY route_id) AS share
FROM (
    SELECT route_id, boroname AS borough, count(DISTINCT position_id) AS position_count
    FROM observations
    LEFT JOIN (SELECT position_id, min(try_cast(key AS BIGINT)) AS feature_id FROM positions_in_polygons
               WHERE layer = 'borough' AND NOT on_outline GROUP BY ALL) USING (position_id)
    LEFT JOIN borough_shapes USING (feature_id)
    WHERE has_fix
    GROUP BY ALL
)
