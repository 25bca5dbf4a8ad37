-- Rows, positions and buses per route and slot.
-- uses: observations
SELECT route_id, slot AS slot_start, count(*) AS row_count, count(DISTINCT position_id) AS position_count,
       count(DISTINCT vehicle_id) AS vehicle_count, min(collected_at) AS first_at, max(collected_at) AS last_at
FROM observations GROUP BY ALL
