-- Missing ids and broken links within each feed.
WITH broken AS (
    SELECT feed_rank, 'route_id_null' AS rule_name FROM gtfs_routes WHERE route_id IS NULL
    UNION ALL SELECT feed_rank, 'stop_id_null' FROM gtfs_stops WHERE stop_id IS NULL
    UNION ALL SELECT feed_rank, 'trip_key_null' FROM gtfs_trips WHERE trip_id IS NULL OR route_id IS NULL
    UNION ALL SELECT feed_rank, 'call_key_null' FROM gtfs_stop_times WHERE trip_id IS NULL OR stop_id IS NULL
    UNION ALL SELECT feed_rank, 'trip_unknown_route'
              FROM gtfs_trips ANTI JOIN gtfs_routes USING (feed_rank, route_id) WHERE route_id IS NOT NULL
    UNION ALL SELECT feed_rank, 'trip_without_calls'
              FROM gtfs_trips ANTI JOIN gtfs_stop_times USING (feed_rank, trip_id) WHERE trip_id IS NOT NULL
    UNION ALL SELECT feed_rank, 'call_unknown_trip'
              FROM gtfs_stop_times ANTI JOIN gtfs_trips USING (feed_rank, trip_id) WHERE trip_id IS NOT NULL
    UNION ALL SELECT feed_rank, 'call_unknown_stop'
              FROM gtfs_stop_times ANTI JOIN gtfs_stops USING (feed_rank, stop_id) WHERE stop_id IS NOT NULL
), due AS (
    SELECT feed_rank, unnest(['route_id_null', 'stop_id_null', 'trip_key_null', 'call_key_null', 'trip_unknown_route',
                              'trip_without_calls', 'call_unknown_trip', 'call_unknown_stop']) AS rule_name
    FROM (SELECT feed_rank FROM gtfs_routes UNION SELECT feed_rank FROM gtfs_stops
          UNION SELECT feed_rank FROM gtfs_trips UNION SELECT feed_rank FROM gtfs_stop_times)
)
SELECT feed_rank, rule_name, count(broken.rule_name) AS violations, if(violations = 0, 'pass', 'fail') AS result
FROM due LEFT JOIN broken USING (feed_rank, rule_name)
GROUP BY feed_rank, rule_name
