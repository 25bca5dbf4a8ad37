-- The lines of the feeds' stops, with numeric coordinates and their place among the lines of one stop.
SELECT *, coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS located,
       row_number() OVER (PARTITION BY stop_id ORDER BY feed_rank, line_no) AS place
FROM (
    SELECT *,
           CASE WHEN isfinite(try_cast(trim(stop_lat) AS DOUBLE)) THEN try_cast(trim(stop_lat) AS DOUBLE) END AS latitude,
           CASE WHEN isfinite(try_cast(trim(stop_lon) AS DOUBLE)) THEN try_cast(trim(stop_lon) AS DOUBLE) END AS longitude
    FROM gtfs_stops
)
