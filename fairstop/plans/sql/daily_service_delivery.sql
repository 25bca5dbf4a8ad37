-- Trips under way against buses seen, per route and local date: every run of every trip against every slot.
-- uses: selected_routes, observations
WITH spans AS (
    SELECT r.route_id, t.feed_rank, t.trip_id, service_id,
           min(try_cast(trim(departure_time) AS INTERVAL)) AS leaves, max(try_cast(trim(departure_time) AS INTERVAL)) AS ends
    FROM selected_routes r
    JOIN gtfs_trips t ON t.route_id = r.timetable_id AND t.feed_rank = r.feed_rank
    JOIN gtfs_stop_times c ON c.trip_id = t.trip_id AND c.feed_rank = t.feed_rank
    GROUP BY ALL
), days AS (
    SELECT DISTINCT CASE isodow(day) WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' ELSE 'Weekday' END AS service_id,
           epoch(timezone('America/New_York', day + INTERVAL 12 HOUR)) - 12 * 3600 AS origin
    FROM (SELECT slot::DATE + unnest(range(-42, 2))::INTEGER AS day FROM (SELECT DISTINCT slot FROM observations))
), due AS (
    SELECT route_id, slot, count(*) AS trips
    FROM spans JOIN days USING (service_id)
    JOIN (SELECT DISTINCT slot FROM observations) ON origin + epoch(leaves) <= epoch(slot) AND epoch(slot) < origin + epoch(ends)
    GROUP BY ALL
), seen AS (
    SELECT route_id, slot, count(DISTINCT vehicle_id) AS buses FROM observations WHERE vehicle_id IS NOT NULL GROUP BY ALL
)
SELECT route_id, timezone('America/New_York', timezone('UTC', slot))::DATE AS local_date,
       sum(coalesce(trips, 0))::BIGINT AS scheduled, sum(coalesce(buses, 0))::BIGINT AS observed,
       sum(least(coalesce(trips, 0), coalesce(buses, 0)))::BIGINT AS delivered,
       delivered / nullif(scheduled, 0) AS delivered_share
FROM due FULL JOIN seen USING (route_id, slot)
GROUP BY route_id, local_date
