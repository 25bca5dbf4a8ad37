-- The stops that each studied route serves.
-- uses: scheduled_calls
SELECT DISTINCT stop_id, route_id FROM scheduled_calls
