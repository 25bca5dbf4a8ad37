-- Every chain of a studied route, one of its trips and a call of that trip.
-- uses: selected_routes
SELECT r.route_id, t.trip_id, c.stop_id, r.feed_rank = t.feed_rank AND t.feed_rank = c.feed_rank AS within_feed
FROM selected_routes r
JOIN gtfs_trips t ON t.route_id = r.timetable_id
JOIN gtfs_stop_times c ON c.trip_id = t.trip_id
WHERE c.stop_id <> '' AND c.trip_id <> ''
