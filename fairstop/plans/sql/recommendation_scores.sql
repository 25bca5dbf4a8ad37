-- Category, subject and score of every finding.
-- uses: frequency_needs, coverage_gaps, redesign_changes, access_needs, interborough_gaps
SELECT 1::BIGINT AS category, route_id AS subject_id, dependent_stops::DOUBLE AS score FROM frequency_needs
UNION ALL SELECT 2, tract_id, zero_vehicle_households FROM coverage_gaps
UNION ALL SELECT 3, stop_id, -frequency_change FROM redesign_changes WHERE verdict IN ('removed', 'decreased')
UNION ALL SELECT 4, stop_id, shortfall FROM access_needs
UNION ALL SELECT 5, tract_id, interborough_commute_pct FROM interborough_gaps
