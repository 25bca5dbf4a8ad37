-- The studied rows of the feeds' routes, under the ids of the real-time feed.
SELECT feed_rank, route_id AS timetable_id, nullif(route_long_name, '') AS route_name,
       CASE WHEN agency_id = 'MTA NYCT' THEN 'MTA NYCT_' ELSE 'MTABC_' END || route_id AS route_id
FROM gtfs_routes
WHERE starts_with(route_id, 'Q') AND route_id NOT IN ('Q92', 'Q93', 'Q96', 'Q97', 'Q107', 'Q108', 'Q109', 'Q121')
