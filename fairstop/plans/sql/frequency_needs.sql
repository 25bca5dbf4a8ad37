-- Low-service routes, ranked by their transit-dependent stops.
-- uses: route_overview, stop_routes, stop_dependency
SELECT route_id, vehicle_count, count(*) AS dependent_stops, rank() OVER (ORDER BY dependent_stops DESC) AS priority
FROM route_overview JOIN stop_routes USING (route_id) JOIN stop_dependency USING (stop_id)
WHERE service_quality_tier = 'Low' AND transit_dependent
GROUP BY route_id, vehicle_count
