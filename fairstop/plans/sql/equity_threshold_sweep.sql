-- Flagged stops and tracts at each access threshold.
-- uses: equity_overlay
SELECT percent::INTEGER AS threshold_pct, count(stop_id) AS low_access_stops,
       count(stop_id) FILTER (transit_dependent) AS flagged_stops,
       count(DISTINCT tract_id) FILTER (transit_dependent) AS flagged_tracts
FROM generate_series(0, 100, 5) AS settings(percent)
LEFT JOIN equity_overlay ON round(composite_score, 9) < percent / 100
GROUP BY ALL
