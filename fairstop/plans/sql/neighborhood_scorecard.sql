-- Frequency, access and priority stops per neighbourhood.
-- uses: equity_overlay, stop_frequency, tract_overlaps
SELECT nta_code, nta_name, coalesce(sum(w), 0) AS stop_weight, weighted_avg(frequency, w) AS mean_frequency,
       weighted_avg(composite_score, w) AS mean_access,
       coalesce(sum(w) FILTER (flagged AND service_quality_tier = 'Low'), 0) AS priority_weight
FROM nta_shapes
LEFT JOIN (SELECT * EXCLUDE (nta_name), overlap_pct AS w
           FROM equity_overlay JOIN stop_frequency USING (stop_id) JOIN tract_overlaps USING (tract_id)) USING (nta_code)
GROUP BY ALL
