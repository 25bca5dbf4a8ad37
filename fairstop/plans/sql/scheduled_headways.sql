-- Planned departures and waits per route, direction, stop and service day.
-- uses: selected_routes
WITH departures AS (
    SELECT DISTINCT r.route_id, direction_id, stop_id, service_id,
           epoch(try_cast(trim(departure_time) AS INTERVAL)) / 60 AS minute
    FROM selected_routes r
    JOIN gtfs_trips t ON t.route_id = r.timetable_id AND t.feed_rank = r.feed_rank
    JOIN gtfs_stop_times c ON c.trip_id = t.trip_id AND c.feed_rank = t.feed_rank
    WHERE stop_id <> '' AND c.trip_id <> '' AND minute IS NOT NULL
)
SELECT route_id, direction_id, stop_id, service_id, count(*) AS departures,
       (max(minute) - min(minute)) / 60 AS span_hours,
       avg(wait) AS mean_headway_minutes, max(wait) AS max_headway_minutes
FROM (SELECT *, minute - lag(minute) OVER line AS wait FROM departures
      WINDOW line AS (PARTITION BY route_id, direction_id, stop_id, service_id ORDER BY minute))
GROUP BY ALL
