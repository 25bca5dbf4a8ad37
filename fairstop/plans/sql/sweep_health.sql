-- Answers, failures, misses, late landings and length of each sweep.
-- uses: parsed_responses, active_routes
SELECT time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(collected_at))) AS slot_start,
       count(DISTINCT route_id) FILTER (outcome IN ('ok', 'empty')) AS routes_answered,
       count(DISTINCT route_id) - routes_answered AS routes_failed,
       (SELECT count(*) FROM active_routes) - count(DISTINCT route_id) AS routes_missed,
       count(*) FILTER (landed_at > collected_at + INTERVAL 30 MINUTE) AS late_responses,
       (epoch_us(max(collected_at)) - epoch_us(min(collected_at))) / 1e6 AS sweep_seconds
FROM parsed_responses SEMI JOIN active_routes USING (route_id)
GROUP BY slot_start
