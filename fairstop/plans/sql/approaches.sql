-- The distinct positions of a known bus on its way to a stop.
-- uses: observations
SELECT DISTINCT * FROM observations WHERE vehicle_id IS NOT NULL AND stop_id IS NOT NULL
