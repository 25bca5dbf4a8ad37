-- Whether each stop-route link holds within one feed.
-- uses: scheduled_calls
SELECT stop_id, route_id, bool_or(within_feed) AS within_feed FROM scheduled_calls GROUP BY ALL
