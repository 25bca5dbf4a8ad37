-- Flagged stops, ranked by their shortfall in access.
-- uses: equity_overlay, access_measures
SELECT stop_id, tract_id, round(0.5 - composite_score, 9) AS shortfall,
       list_where(['fqhc', 'library', 'park', 'school', 'subway'],
                  [fqhc_count = 0, library_count = 0, park_count = 0, school_count = 0, subway_count = 0])
           AS missing_services,
       rank() OVER (ORDER BY shortfall DESC) AS priority
FROM equity_overlay JOIN access_measures USING (stop_id) WHERE flagged
