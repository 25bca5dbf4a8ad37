-- The features of the overlay map: transit-dependent tracts and located stops.
-- uses: census_tracts, polygons, equity_overlay, feed_stops
SELECT 'tracts' AS layer, tract_id AS feature_key, len(corners)::INTEGER AS vertex_count,
       list_min([v[1] FOR v IN corners]) AS min_lon, list_min([v[2] FOR v IN corners]) AS min_lat,
       NULL::DOUBLE AS composite_score, NULL::BOOLEAN AS flagged
FROM census_tracts
JOIN (SELECT key AS tract_id, flatten(flatten(pieces)) AS corners FROM polygons WHERE layer = 'tract') USING (tract_id)
WHERE transit_dependent AND len(corners) > 0
UNION ALL
SELECT 'stops', stop_id, 1, longitude, latitude, composite_score, flagged
FROM equity_overlay JOIN feed_stops USING (stop_id) WHERE located
