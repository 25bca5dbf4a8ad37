-- The weight of low-access, low-service stops per area and dependency group.
-- uses: equity_overlay, stop_dependency, stop_frequency, tract_overlaps
WITH stops AS (
    SELECT equity_overlay.tract_id, dependency,
           coalesce(low_access AND service_quality_tier = 'Low', false)::INTEGER AS underserved
    FROM equity_overlay JOIN stop_dependency USING (stop_id) JOIN stop_frequency USING (stop_id)
), weighted AS (
    SELECT 'tract' AS level, tract_id AS area_id, dependency, underserved, 1::DOUBLE AS weight
    FROM stops WHERE tract_id IS NOT NULL
    UNION ALL SELECT 'nta', nta_code, dependency, underserved, overlap_pct FROM stops JOIN tract_overlaps USING (tract_id)
)
SELECT level, area_id, dependency, sum(weight) AS stop_weight, sum(weight * underserved) AS underserved_weight,
       underserved_weight / stop_weight AS underserved_share,
       underserved_share / (SELECT nullif(avg(underserved), 0) FROM stops) AS concentration_ratio
FROM weighted GROUP BY level, area_id, dependency
