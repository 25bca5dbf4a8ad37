-- Frequency per route, direction and stop.
-- uses: approaches, observations
SELECT route_id, direction_ref, stop_id, count(DISTINCT (vehicle_id, slot)) AS sightings,
       sightings / (SELECT count(DISTINCT slot) FROM observations) AS frequency
FROM approaches GROUP BY route_id, direction_ref, stop_id
