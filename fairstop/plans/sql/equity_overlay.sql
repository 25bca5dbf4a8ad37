-- Served stops, flagged if they are low-access and in a transit-dependent tract.
-- uses: proximity_scores, stop_dependency
SELECT stop_id, tract_id, composite_score, transit_dependent, round(composite_score, 9) < 0.5 AS low_access,
       coalesce(low_access AND transit_dependent, false) AS flagged
FROM proximity_scores JOIN stop_dependency USING (stop_id)
