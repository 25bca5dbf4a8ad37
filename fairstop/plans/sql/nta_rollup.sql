-- Tract figures per neighbourhood, weighted by overlap.
-- uses: tract_overlaps, census_tracts
SELECT n.nta_code, n.nta_name, count(tract_id) AS tract_count,
       coalesce(sum(w * a.households), 0) AS households,
       coalesce(sum(w * a.households) FILTER (transit_dependent), 0) AS dependent_households,
       weighted_avg(c.median_income, w) AS median_income,
       weighted_avg(c.zero_vehicle_pct, w) AS zero_vehicle_pct,
       weighted_avg(c.housing_cost_burden_pct, w) AS housing_cost_burden_pct,
       weighted_avg(c.interborough_commute_pct, w) AS interborough_commute_pct
FROM nta_shapes n
LEFT JOIN (SELECT nta_code, tract_id, overlap_pct AS w FROM tract_overlaps) USING (nta_code)
LEFT JOIN census_tracts c USING (tract_id)
LEFT JOIN acs_tracts a USING (tract_id)
GROUP BY n.nta_code, n.nta_name
