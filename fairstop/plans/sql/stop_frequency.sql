-- Sightings, frequency and service tier per served stop.
-- uses: served_stops, approaches, observations
SELECT stop_id, sightings,
       coalesce(sightings / (SELECT nullif(count(DISTINCT slot), 0) FROM observations), 0) AS frequency,
       CASE WHEN p < 1 / 3 THEN 'Low' WHEN p < 2 / 3 THEN 'Medium' ELSE 'High' END AS service_quality_tier
FROM (
    SELECT stop_id, count(slot) AS sightings, percent_rank() OVER (ORDER BY sightings) AS p
    FROM served_stops LEFT JOIN (SELECT DISTINCT stop_id, vehicle_id, slot FROM approaches) USING (stop_id)
    GROUP BY stop_id
)
