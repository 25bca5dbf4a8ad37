-- The winning line of each stop.
-- uses: stop_lines
SELECT stop_id, stop_name, latitude, longitude, located FROM stop_lines WHERE place = 1 AND stop_id IS NOT NULL
