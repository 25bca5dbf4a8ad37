-- The history with one row per route, bus and slot.
-- uses: observations
SELECT * EXCLUDE (slot, stop_id, has_fix), collected_at::DATE AS collected_date
FROM (
    SELECT * FROM observations WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY route_id, vehicle_id, slot ORDER BY collected_at, position_id) = 1
    UNION ALL
    SELECT DISTINCT * FROM observations WHERE vehicle_id IS NULL
)
