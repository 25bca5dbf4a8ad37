-- Buses and service tier per route.
-- uses: active_routes
SELECT route_id, vehicle_count,
       CASE WHEN p < 1 / 3 THEN 'Low' WHEN p < 2 / 3 THEN 'Medium' ELSE 'High' END AS service_quality_tier
FROM (
    SELECT route_id, count(DISTINCT vehicle_id) AS vehicle_count, percent_rank() OVER (ORDER BY vehicle_count) AS p
    FROM vehicle_positions FULL JOIN active_routes USING (route_id) GROUP BY route_id
)
