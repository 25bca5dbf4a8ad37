-- The fewest rides from each served stop to one outside the study area.
-- uses: stop_table, stop_routes
WITH RECURSIVE links AS MATERIALIZED (
    SELECT stop_id, route_id, geometry IS NOT NULL AND borough IS NULL AS is_exit
    FROM stop_routes JOIN stop_table USING (stop_id)
), changes AS MATERIALIZED (
    SELECT DISTINCT a.route_id AS src, b.route_id AS dst FROM links a JOIN links b USING (stop_id)
), journeys(route_id, legs) AS (
    SELECT route_id, 1 FROM links WHERE is_exit
    UNION SELECT dst, legs + 1 FROM journeys JOIN changes ON src = route_id
          WHERE legs < (SELECT count(DISTINCT route_id) FROM links)
)
SELECT stop_id, min(if(is_exit, 0, legs)) AS rides FROM links LEFT JOIN journeys USING (route_id) GROUP BY ALL
