-- Scheduled trips beside sightings per route and stop.
-- uses: scheduled_calls, approaches
SELECT route_id, stop_id, count(DISTINCT trip_id) AS scheduled_trips, count(slot) AS sightings,
       CASE WHEN sightings = 0 THEN 'scheduled_only' WHEN scheduled_trips = 0 THEN 'observed_only' ELSE 'both' END AS status
FROM (SELECT route_id, stop_id, trip_id FROM scheduled_calls
      UNION ALL BY NAME SELECT DISTINCT route_id, stop_id, vehicle_id, slot FROM approaches)
GROUP BY route_id, stop_id
