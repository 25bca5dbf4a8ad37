-- Modularity and coverage of grouping stops by tract and by route.
-- uses: stop_arcs, stop_tracts, stop_routes, served_stops
WITH given AS (
    SELECT 'tract' AS labelling, stop_id, tract_id AS name FROM stop_tracts
    UNION ALL SELECT 'route', stop_id, min(route_id) FROM stop_routes GROUP BY stop_id
), labels AS (
    SELECT labelling, stop_id, coalesce('group ' || name, 'stop ' || stop_id) AS label,
           count(*) OVER (PARTITION BY labelling, label) AS size
    FROM (SELECT DISTINCT src AS stop_id, unnest(['tract', 'route']) AS labelling FROM stop_arcs)
    LEFT JOIN given USING (labelling, stop_id)
), clusters AS (
    SELECT a.labelling, sum(if(a.label = b.label, weight, 0)) / total - pow(sum(weight) / total, 2) AS part
    FROM (SELECT *, sum(weight) OVER () AS total FROM stop_arcs)
    JOIN labels a ON a.stop_id = src
    JOIN labels b ON b.stop_id = dst AND b.labelling = a.labelling
    GROUP BY a.labelling, a.label, total
)
SELECT k.labelling, count(part) AS cluster_count, sum(part) AS modularity,
       (SELECT count(*) FROM labels l SEMI JOIN served_stops USING (stop_id) WHERE l.labelling = k.labelling AND size >= 2)
           / (SELECT nullif(count(*), 0) FROM served_stops) AS coverage
FROM (VALUES ('tract'), ('route')) k(labelling) LEFT JOIN clusters USING (labelling)
GROUP BY k.labelling
