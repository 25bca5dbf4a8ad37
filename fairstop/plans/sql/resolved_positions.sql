-- Each position with its route and next stop.
-- uses: observations, feed_stops
SELECT DISTINCT position_id, p.route_id,
       CASE WHEN r.active THEN 'active' WHEN r.route_id IS NOT NULL THEN 'inactive' ELSE 'unknown' END AS route_status,
       route_name, p.stop_id, s.stop_id IS NOT NULL AS stop_known, stop_name
FROM observations p
LEFT JOIN (SELECT route_id, bool_or(active) AS active, min(route_name) AS route_name FROM stored_routes GROUP BY ALL) r
       ON r.route_id = p.route_id
LEFT JOIN feed_stops s ON s.stop_id = p.stop_id
