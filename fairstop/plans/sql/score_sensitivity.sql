-- The weighted access score beside the plain mean.
-- uses: proximity_scores, scaled_access
SELECT stop_id, composite_score, equal_weight_score, round(composite_score - equal_weight_score, 9) AS difference,
       (round(composite_score, 9) < 0.5) <> (round(equal_weight_score, 9) < 0.5) AS flips
FROM proximity_scores
JOIN (SELECT stop_id, avg(scaled) AS equal_weight_score FROM scaled_access GROUP BY ALL) USING (stop_id)
