-- Transit-dependent tracts where no stop sees a bus, ranked by households without a car.
-- uses: census_tracts, stop_tracts, stop_frequency
SELECT tract_id, count(stop_id) AS stop_count, zero_vehicle_households,
       rank() OVER (ORDER BY zero_vehicle_households DESC) AS priority
FROM census_tracts JOIN acs_tracts USING (tract_id)
LEFT JOIN (SELECT * FROM stop_tracts JOIN stop_frequency USING (stop_id)) USING (tract_id)
WHERE transit_dependent AND geometry IS NOT NULL
GROUP BY tract_id, zero_vehicle_households
HAVING count(*) FILTER (sightings > 0) = 0
