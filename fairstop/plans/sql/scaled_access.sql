-- One row per served stop and scored measure, with its weight and its value scaled to 0..1.
-- uses: access_measures
SELECT *, CASE WHEN max(access_value) OVER kind = min(access_value) OVER kind THEN 0 * access_value
               ELSE (access_value - min(access_value) OVER kind)
                    / (max(access_value) OVER kind - min(access_value) OVER kind) END AS scaled
FROM (
    SELECT stop_id, unnest(['Subway', 'Schools', 'FQHCs', 'Libraries', 'Parks', 'Food Access']) AS service_type,
           unnest([subway_count, school_count, fqhc_count, library_count, park_count, food_access_score]) AS access_value,
           unnest([3, 2, 3, 1, 1, 3]) AS weight
    FROM access_measures
)
WINDOW kind AS (PARTITION BY service_type)
