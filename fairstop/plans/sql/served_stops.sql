-- The feed stops that a studied route calls at.
-- uses: feed_stops, stop_routes
SELECT * FROM feed_stops WHERE stop_id IN (SELECT stop_id FROM stop_routes)
