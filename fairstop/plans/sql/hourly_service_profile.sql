-- Mean buses per route, local hour and kind of day.
-- uses: observations
WITH slots AS (
    SELECT DISTINCT slot, slot AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS clock FROM observations
)
SELECT route_id, if(isodow(clock) >= 6, 'weekend', 'weekday') AS day_type, hour(clock)::INTEGER AS local_hour,
       count(DISTINCT slot) AS observed_slots, count(vehicle_id) AS sightings, sightings / observed_slots AS mean_vehicles
FROM (SELECT * FROM (SELECT DISTINCT route_id FROM observations), slots)
LEFT JOIN (SELECT DISTINCT route_id, slot, vehicle_id FROM observations) USING (route_id, slot)
GROUP BY route_id, day_type, local_hour
