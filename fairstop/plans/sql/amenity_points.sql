-- The distinct amenity records, with the coordinates of those that are a readable point.
SELECT amenity_id, layer, updated_on, details,
       CASE WHEN abs(x) <= 180 AND abs(y) <= 90 THEN x END AS longitude,
       CASE WHEN abs(x) <= 180 AND abs(y) <= 90 THEN y END AS latitude
FROM (
    SELECT *,
           try_cast(CASE WHEN layer = 'library' THEN details ->> '$.longitude'
                         WHEN (place ->> '$.type') = 'Point' THEN place ->> '$.coordinates[0]' END AS DOUBLE) AS x,
           try_cast(CASE WHEN layer = 'library' THEN details ->> '$.latitude'
                         WHEN (place ->> '$.type') = 'Point' THEN place ->> '$.coordinates[1]' END AS DOUBLE) AS y
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(attributes) THEN attributes END AS details,
                 CASE WHEN json_valid(geometry) THEN geometry END AS place
          FROM amenity_records)
)
