-- Runs of slots without a row, per active route and for all routes.
-- uses: active_routes, observations, slot_calendar
WITH missed AS (
    SELECT route_id, slot FROM (SELECT * FROM active_routes, slot_calendar) ANTI JOIN observations USING (route_id, slot)
    UNION ALL SELECT NULL, slot FROM slot_calendar ANTI JOIN observations USING (slot)
)
SELECT route_id, min(slot) AS gap_start, max(slot) + INTERVAL 15 MINUTE AS gap_end, count(*) AS missed_slots
FROM (SELECT *, epoch(slot) / 900 - row_number() OVER (PARTITION BY route_id ORDER BY slot) AS run FROM missed)
GROUP BY route_id, run
