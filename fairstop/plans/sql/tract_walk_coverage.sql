-- The share of each tract's lattice points within 400 m of a served stop that sees buses.
-- uses: polygons, polygon_edges, census_tracts, stop_frequency, feed_stops
WITH lattice_rows AS (
    SELECT key, min(x1) AS west, max(x1) AS east,
           (unnest(generate_series(floor(min(y1) * 1024)::INTEGER, floor(max(y1) * 1024)::INTEGER)) + 0.5) / 1024 AS y
    FROM polygon_edges WHERE layer = 'tract' GROUP BY key
), lattice AS (
    SELECT key, y, (unnest(generate_series(floor(west * 1024)::INTEGER, floor(east * 1024)::INTEGER)) + 0.5) / 1024 AS x
    FROM lattice_rows
), inside AS (
    SELECT key AS tract_id, x, y
    FROM (SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side FROM lattice JOIN polygon_edges USING (key)
          WHERE layer = 'tract' AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
    GROUP BY ALL
    HAVING bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > y) <> (y2 > y) AND side * (y2 - y1) > 0) % 2 = 1
), probes AS (
    SELECT * FROM inside
    UNION ALL SELECT key, flatten(flatten(pieces))[1][1], flatten(flatten(pieces))[1][2]
              FROM polygons WHERE layer = 'tract' AND pieces IS NOT NULL AND key NOT IN (SELECT tract_id FROM inside)
), reached AS (
    SELECT DISTINCT tract_id, x, y, true AS covered
    FROM probes, (SELECT * FROM stop_frequency JOIN feed_stops USING (stop_id) WHERE located AND sightings > 0)
    WHERE 2 * 6371008.8 * asin(sqrt(pow(sin(radians(y - latitude) / 2), 2)
          + cos(radians(y)) * cos(radians(latitude)) * pow(sin(radians(x - longitude) / 2), 2))) <= 400
)
SELECT tract_id, transit_dependent, count(covered) / nullif(count(x), 0) AS covered_share,
       (1 - covered_share) * zero_vehicle_households AS carless_households_beyond_walk
FROM census_tracts JOIN acs_tracts USING (tract_id)
LEFT JOIN probes USING (tract_id) LEFT JOIN reached USING (tract_id, x, y)
GROUP BY tract_id, transit_dependent, zero_vehicle_households
