-- Rows of the position history that break each rule.
-- uses: observations
SELECT rule_name, violations, rows_checked, if(violations = 0, 'pass', 'fail') AS result
FROM (UNPIVOT (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (vehicle_id IS NULL) AS vehicle_missing,
           count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS coordinate_missing,
           count(*) FILTER (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180) AS coordinate_range,
           count(*) FILTER (bearing NOT BETWEEN 0 AND 360) AS bearing_range,
           count(*) FILTER (direction_ref NOT IN ('0', '1')) AS direction_value,
           count(*) FILTER (route_id NOT IN (SELECT route_id FROM stored_routes)) AS route_orphan,
           count(stop_id) FILTER (stop_id NOT IN (SELECT stop_id FROM gtfs_stops WHERE stop_id IS NOT NULL)) AS stop_orphan,
           count(*) - count(DISTINCT position_id) AS id_repeated
    FROM observations
) ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule_name VALUE violations)
