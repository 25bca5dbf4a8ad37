-- Slots and rows of each active route in the history's last 24 hours.
-- uses: active_routes, observations
SELECT route_id, checked_at, 'row_count' AS check_type, if(found_slots = 96, 'pass', 'fail') AS result,
       'Expected 96 rows in last 24h, found ' || found_slots AS detail, found_slots, found_rows
FROM (
    SELECT r.route_id, checked_at, count(DISTINCT slot) AS found_slots, count(slot) AS found_rows
    FROM (SELECT *, (SELECT max(slot) + INTERVAL 15 MINUTE FROM observations) AS checked_at FROM active_routes) r
    LEFT JOIN observations o ON o.route_id = r.route_id AND collected_at >= checked_at - INTERVAL 24 HOUR
    GROUP BY ALL
)
