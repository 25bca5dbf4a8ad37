-- Service per stop and day, over the history and the landed responses together.
-- uses: collected_positions, observations
SELECT regexp_replace(next_stop_ref, '^MTA_', '') AS stop_id, collected_at::DATE AS service_date,
       count(DISTINCT (vehicle_id, time_bucket(INTERVAL 15 MINUTE, collected_at))) AS sightings,
       count(DISTINCT time_bucket(INTERVAL 15 MINUTE, collected_at)) AS slots_served,
       count(DISTINCT route_id) AS route_count
FROM (SELECT route_id, vehicle_id, next_stop_ref, collected_at FROM observations
      UNION ALL SELECT route_id, vehicle_id, next_stop_ref, collected_at FROM collected_positions)
WHERE vehicle_id IS NOT NULL AND next_stop_ref IS NOT NULL
GROUP BY ALL
