-- The routes with any active row.
SELECT DISTINCT route_id FROM stored_routes WHERE active
