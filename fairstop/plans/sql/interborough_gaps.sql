-- Tracts with many out-commuters and no route that leaves the study area, ranked by that share.
-- uses: census_tracts, stop_tracts, stop_routes, stop_table
WITH links AS (
    SELECT tract_id, route_id,
           route_id IN (SELECT route_id FROM stop_routes JOIN stop_table USING (stop_id)
                        WHERE geometry IS NOT NULL AND borough IS NULL) AS leaves
    FROM stop_routes JOIN stop_tracts USING (stop_id)
)
SELECT tract_id, interborough_commute_pct, count(DISTINCT route_id) AS route_count,
       rank() OVER (ORDER BY interborough_commute_pct DESC) AS priority
FROM census_tracts JOIN acs_tracts USING (tract_id) LEFT JOIN links USING (tract_id)
WHERE geometry IS NOT NULL AND interborough_commute_pct > (SELECT median(interborough_commute_pct) FROM census_tracts)
GROUP BY tract_id, interborough_commute_pct
HAVING count(*) FILTER (leaves) = 0
