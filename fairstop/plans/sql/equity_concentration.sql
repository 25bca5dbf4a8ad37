-- The share of low-access, low-service stops per dependency group.
-- uses: equity_overlay, stop_dependency, stop_frequency
WITH stops AS (
    SELECT dependency, coalesce(low_access AND service_quality_tier = 'Low', false)::INTEGER AS underserved
    FROM equity_overlay JOIN stop_dependency USING (stop_id) JOIN stop_frequency USING (stop_id)
)
SELECT dependency, count(*) AS stop_count, sum(underserved)::BIGINT AS underserved_stops,
       avg(underserved) AS underserved_share,
       avg(underserved) / (SELECT nullif(avg(underserved), 0) FROM stops) AS concentration_ratio
FROM stops GROUP BY dependency
