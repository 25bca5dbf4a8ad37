-- Spells of an hour or more in which a bus reports one spot.
-- uses: observations
WITH marked AS (
    SELECT *, coalesce(latitude <> lag(latitude) OVER bus OR longitude <> lag(longitude) OVER bus
                       OR slot > lag(slot) OVER bus + INTERVAL 30 MINUTE, true) AS moved
    FROM (SELECT DISTINCT * FROM observations WHERE vehicle_id IS NOT NULL AND has_fix)
    WINDOW bus AS (PARTITION BY vehicle_id ORDER BY collected_at, position_id)
)
SELECT vehicle_id, min(collected_at) AS started_at, max(collected_at) AS ended_at,
       first(route_id ORDER BY collected_at, position_id) AS route_id, latitude, longitude, count(*) AS position_count
FROM (SELECT *, sum(moved::INTEGER) OVER (PARTITION BY vehicle_id ORDER BY collected_at, position_id) AS spell
      FROM marked)
GROUP BY vehicle_id, spell, latitude, longitude
HAVING max(collected_at) >= min(collected_at) + INTERVAL 1 HOUR
