-- The share of each tract's area in each neighbourhood: signed areas under the lower of every two edges.
-- uses: polygon_edges
WITH edges AS (
    SELECT *, if(ring = 1, 1, -1) * sign(x2 - x1)
              * sign(sum((x2 - x1) * (y1 + y2)) OVER (PARTITION BY layer, key, piece, ring)) AS facing,
           (y2 - y1) / (x2 - x1) AS slope
    FROM polygon_edges WHERE layer IN ('tract', 'nta') AND x1 <> x2
), boxes AS (
    SELECT layer, key, min(least(x1, x2)) AS west, max(greatest(x1, x2)) AS east,
           min(least(y1, y2)) AS south, max(greatest(y1, y2)) AS north
    FROM edges GROUP BY ALL
), areas AS (
    SELECT key AS tract_id, sum(facing * abs(x2 - x1) * ((y1 - south) + (y2 - south)) / 2) AS area
    FROM edges JOIN boxes USING (layer, key) WHERE layer = 'tract' GROUP BY ALL
), near AS MATERIALIZED (
    SELECT t.key AS tract_id, n.key AS nta_code, t.south
    FROM boxes t JOIN boxes n ON t.west < n.east AND n.west < t.east AND t.south < n.north AND n.south < t.north
    WHERE t.layer = 'tract' AND n.layer = 'nta'
), spans AS (
    SELECT tract_id, nta_code, a.facing * b.facing AS facing,
           greatest(least(a.x1, a.x2), least(b.x1, b.x2)) AS lo, least(greatest(a.x1, a.x2), greatest(b.x1, b.x2)) AS hi,
           a.y1 - south + a.slope * (lo - a.x1) AS a_lo, a.y1 - south + a.slope * (hi - a.x1) AS a_hi,
           b.y1 - south + b.slope * (lo - b.x1) AS b_lo, b.y1 - south + b.slope * (hi - b.x1) AS b_hi
    FROM near
    JOIN edges a ON a.layer = 'tract' AND a.key = tract_id
    JOIN edges b ON b.layer = 'nta' AND b.key = nta_code
), cut AS (
    SELECT *, if((a_lo - b_lo) * (a_hi - b_hi) < 0, (a_lo - b_lo) / (a_lo - b_lo - a_hi + b_hi), 0.5) AS t,
           least(a_lo + t * (a_hi - a_lo), b_lo + t * (b_hi - b_lo)) AS middle
    FROM spans WHERE lo < hi
)
SELECT tract_id, nta_code, nta_name,
       least(1, sum(facing * (hi - lo) * (t * least(a_lo, b_lo) + middle + (1 - t) * least(a_hi, b_hi)) / 2) / area)
           AS overlap_pct
FROM cut JOIN areas USING (tract_id) JOIN nta_shapes USING (nta_code)
WHERE area > 1e-14
GROUP BY tract_id, nta_code, nta_name, area
HAVING overlap_pct >= 1e-6
