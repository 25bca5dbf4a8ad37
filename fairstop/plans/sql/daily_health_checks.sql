-- Volume, gap and range checks for every day of the history.
-- uses: active_routes, observations
WITH slots AS (
    SELECT unnest(range(min(slot)::DATE, max(slot)::DATE + 1, INTERVAL 15 MINUTE)) AS slot FROM observations
), grid AS (
    SELECT route_id, slot, count(position_id) > 0 AS filled
    FROM (SELECT * FROM active_routes, slots) LEFT JOIN observations USING (route_id, slot) GROUP BY route_id, slot
    UNION ALL SELECT NULL, slot, slot IN (SELECT slot FROM observations) FROM slots
), stretches AS (
    SELECT route_id, slot::DATE AS day, count(*) FILTER (filled) AS filled_slots, count(*) FILTER (NOT filled) AS missed
    FROM (SELECT *, sum(filled::INTEGER) OVER (PARTITION BY route_id ORDER BY slot) AS stretch FROM grid)
    GROUP BY route_id, day, stretch
), checks AS (
    SELECT day, 'row_count' AS check_type, route_id, sum(filled_slots)::BIGINT AS found, found >= 96 AS passed,
           'Expected 96 rows in last 24h' AS rule
    FROM stretches WHERE route_id IS NOT NULL GROUP BY day, route_id
    UNION ALL
    SELECT day, 'gap_detection', route_id, max(missed), max(missed) <= 2, 'Expected at most 2 missed slots in a row'
    FROM stretches GROUP BY day, route_id
    UNION ALL
    SELECT slot::DATE, 'schema_violation', NULL,
           count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180 OR bearing NOT BETWEEN 0 AND 360) AS bad, bad = 0,
           'Expected no rows with values out of range'
    FROM slots LEFT JOIN observations USING (slot) GROUP BY 1
)
SELECT day + INTERVAL 1 DAY AS checked_at, check_type, route_id, if(passed, 'pass', 'fail') AS result,
       rule || ', found ' || found AS detail, found
FROM checks
