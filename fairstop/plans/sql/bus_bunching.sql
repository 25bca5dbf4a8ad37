-- Per route, the sightings that share their slot, direction and stop with another bus.
-- uses: approaches
SELECT route_id, count(*) AS sightings, count(*) FILTER (together > 1) AS bunched_sightings,
       max(together) AS largest_bunch, bunched_sightings / sightings AS bunched_share
FROM (SELECT route_id, count(*) OVER (PARTITION BY route_id, direction_ref, stop_id, slot) AS together
      FROM (SELECT DISTINCT route_id, direction_ref, stop_id, slot, vehicle_id FROM approaches))
GROUP BY route_id
