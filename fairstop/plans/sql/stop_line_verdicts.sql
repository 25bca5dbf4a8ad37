-- Whether each line of the feeds' stops is usable, and why not.
-- uses: stop_lines
SELECT feed_rank, line_no, stop_id, stop_name, latitude, longitude,
       CASE WHEN stop_id IS NULL THEN 'no_id'
            WHEN place > 1 THEN 'superseded'
            WHEN stop_lat IS NULL OR stop_lon IS NULL THEN 'missing_coordinate'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_number'
            WHEN NOT located THEN 'out_of_range'
            ELSE 'ok' END AS verdict
FROM stop_lines
