-- Positions, routes and headings per map cell.
-- uses: observations
SELECT floor(longitude * 256)::BIGINT AS cell_x, floor(latitude * 256)::BIGINT AS cell_y,
       count(*) AS position_count, count(DISTINCT route_id) AS route_count,
       count(*) FILTER (heading = 0) AS northbound, count(*) FILTER (heading = 1) AS eastbound,
       count(*) FILTER (heading = 2) AS southbound, count(*) FILTER (heading = 3) AS westbound
FROM (SELECT DISTINCT *, CASE WHEN bearing BETWEEN 0 AND 360 THEN floor((bearing + 45) / 90) % 4 END AS heading
      FROM observations WHERE has_fix)
GROUP BY ALL
