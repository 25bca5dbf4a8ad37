-- The listed buses that cannot become positions.
-- uses: activities
SELECT response_id, activity_index, route_id, reason FROM activities WHERE reason IS NOT NULL
