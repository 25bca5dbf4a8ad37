-- Groups of stops connected by edges of weight 3 or more.
-- uses: stop_arcs
WITH RECURSIVE reach(stop_id, origin) AS (
    SELECT src, src FROM stop_arcs
    UNION SELECT dst, origin FROM reach JOIN stop_arcs ON src = stop_id WHERE weight >= 3 AND origin < dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT stop_id, min(origin) AS component_id FROM reach GROUP BY ALL)
