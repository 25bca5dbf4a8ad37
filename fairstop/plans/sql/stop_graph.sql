-- Transitions of buses between stops, either way.
-- uses: approaches
SELECT least(stop_id, last_stop) AS src, greatest(stop_id, last_stop) AS dst, count(*) AS weight
FROM (SELECT stop_id, slot, lag(stop_id) OVER bus AS last_stop, lag(slot) OVER bus AS last_slot FROM approaches
      WINDOW bus AS (PARTITION BY route_id, vehicle_id ORDER BY collected_at, position_id))
WHERE stop_id <> last_stop AND slot <= last_slot + INTERVAL 30 MINUTE
GROUP BY ALL
