-- Each feed stop's tract and how that tract depends on transit.
-- uses: stop_tracts, census_tracts
SELECT stop_id, tract_id, transit_dependent,
       CASE WHEN transit_dependent THEN 'dependent' WHEN NOT transit_dependent THEN 'not_dependent'
            ELSE 'unknown' END AS dependency
FROM stop_tracts LEFT JOIN census_tracts USING (tract_id)
