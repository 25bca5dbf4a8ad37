-- Every slot from the history's first to its last.
-- uses: observations
SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM observations
