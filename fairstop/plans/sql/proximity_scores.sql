-- The access measures of each served stop, and their weighted mean.
-- uses: access_measures, scaled_access
SELECT * FROM access_measures
LEFT JOIN (SELECT stop_id, sum(weight * scaled) / sum(weight) AS composite_score
           FROM scaled_access WHERE scaled IS NOT NULL GROUP BY ALL) USING (stop_id)
