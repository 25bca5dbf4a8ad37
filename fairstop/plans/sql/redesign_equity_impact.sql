-- Winners and losers of the redesign per dependency group.
-- uses: redesign_changes, stop_dependency
SELECT coalesce(dependency, 'unknown') AS dependency, count(*) AS stop_count,
       count(*) FILTER (verdict IN ('added', 'increased')) AS gained_stops,
       count(*) FILTER (verdict IN ('removed', 'decreased')) AS lost_stops,
       avg(frequency_before) AS mean_before, avg(frequency_after) AS mean_after
FROM redesign_changes LEFT JOIN stop_dependency USING (stop_id) GROUP BY 1
