-- Each bus's spells of work on one route.
-- uses: observations
WITH marked AS (
    SELECT *, coalesce(route_id <> lag(route_id) OVER bus OR slot > lag(slot) OVER bus + INTERVAL 30 MINUTE, true) AS starts
    FROM (SELECT DISTINCT * FROM observations WHERE vehicle_id IS NOT NULL)
    WINDOW bus AS (PARTITION BY vehicle_id ORDER BY collected_at, position_id)
)
SELECT vehicle_id, run_no, route_id, min(collected_at) AS started_at, max(collected_at) AS ended_at,
       count(*) AS position_count
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY vehicle_id ORDER BY collected_at, position_id)::BIGINT AS run_no
      FROM marked)
GROUP BY ALL
