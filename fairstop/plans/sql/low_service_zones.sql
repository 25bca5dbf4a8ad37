-- Low-service stops chained by walks of up to 400 m.
-- uses: stop_frequency, feed_stops
WITH RECURSIVE low AS MATERIALIZED (
    SELECT * FROM stop_frequency JOIN feed_stops USING (stop_id) WHERE located AND service_quality_tier = 'Low'
), walks AS MATERIALIZED (
    SELECT a.stop_id AS src, b.stop_id AS dst FROM low a, low b
    WHERE 2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
          * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 400
), reach(stop_id, origin) AS (
    SELECT stop_id, stop_id FROM low
    UNION SELECT dst, origin FROM reach JOIN walks ON src = stop_id WHERE origin < dst
)
SELECT stop_id, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_size,
       sum(sightings) OVER (PARTITION BY zone_id)::BIGINT AS zone_sightings
FROM (SELECT stop_id, min(origin) AS zone_id FROM reach GROUP BY ALL) JOIN low USING (stop_id)
